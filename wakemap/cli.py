"""Command-line interface. Run ``python -m wakemap COMMAND``, or pass the same arguments through ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wakemap import queries
from wakemap.canvas import Box, Canvas
from wakemap.functions.mercator import Crs
from wakemap.operators.area_grid import distance_per_cell
from wakemap.operators.regions import filter_valid_regions
from wakemap.plans.export_tracks import export_geoparquet
from wakemap.plans.import_counts import import_cells
from wakemap.plans.make_map import make_map
from wakemap.plans.post_process import SCALES, post_process
from wakemap.plans.post_process_zarr import post_process_zarr
from wakemap.plans.preprocess import preprocess, preprocess_packages, preprocess_sources
from wakemap.plans.render import render, resume_run
from wakemap.plans.republish import Edition, publish, republish
from wakemap.session import build_session
from wakemap.settings import Settings, get_palette, read_config
from wakemap.sources import files
from wakemap.sources.hull_store import HullStore
from wakemap.sources.run_folder import RunFolder
from wakemap.sources.track_store import TrackStore
from wakemap.sources.tracks import read_tracks
from wakemap.streaming.activity import HourlyActivity
from wakemap.streaming.density import LiveDensity
from wakemap.streaming.lines import LiveLines
from wakemap.streaming.live_table import StreamingJob
from wakemap.streaming.progress import RunProgress
from wakemap.streaming.pyramid import LivePyramid
from wakemap.streaming.runner import run_available_now, start_stream
from wakemap.streaming.tracks import LiveTrackStore
from wakemap.streaming.visits import RegionVisits

STREAMING_JOBS = (
    "tracks",
    "density",
    "lines",
    "pyramid",
    "activity",
    "visits",
    "progress",
)

_BBOX_METAVARS = ("WEST", "SOUTH", "EAST", "NORTH")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wakemap").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(options.master), options)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(f"wakemap: {exc}") from exc


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``wakemap.queries``, keyed by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{topic}")
        for topic in queries.TOPICS
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate, project and spatially order delivered tracks into a track store."""
    kwargs = {
        "assumed_crs": Crs(options.crs),
        "first_files": options.first_files,
        "file_count": options.file_count,
    }
    _print_store_summary(
        preprocess(
            spark,
            options.input_file,
            options.output_file,
            box=_get_bbox(options),
            **kwargs,
        )
    )


def _preprocess_packages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Make a track store of a table of whole GeoPackage files."""
    _print_store_summary(
        preprocess_packages(spark, options.input_file, options.output_file)
    )


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish deliveries in different coordinate systems as one GeoParquet data set."""
    _print_store_summary(
        preprocess_sources(
            spark, {path: path for path in options.input_files}, options.output_file
        )
    )


def _export_tracks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write tracks as GeoParquet in another coordinate system, as WKB or as native coordinate lists."""
    files_df = export_geoparquet(
        _tracks(spark, options),
        options.output_file,
        Crs(options.crs),
        native=options.native,
    )
    print(f"{options.output_file}: {files_df.count()} files")


def _area_density(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a new table of the kilometres sailed per square kilometre, on an equal-area grid."""
    cells_df = distance_per_cell(
        _tracks(spark, options), Crs(options.crs), options.cell_m, *options.by
    )
    cells_df.write.parquet(options.output_file)


def _index_hulls(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store tracks in buckets that are indexed by their convex hulls, as input for renders of small areas."""
    store = HullStore(spark, options.output_file)
    store.write(_tracks(spark, options), options.zoom)
    print(f"{store.path}: {store.hulls().count()} buckets")


def _tracks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = TrackStore(spark, options.input_file)
    return store.tracks() if store.exists() else read_tracks(spark, options.input_file)


def _print_store_summary(store: TrackStore) -> None:
    print(
        f"{store.path}: {store.tracks().count()} tracks stored, {store.quarantine().count()} rows quarantined"
    )


def _render(spark: SparkSession, options: argparse.Namespace) -> None:
    """Draw tracks into the base zoom of a new run folder, or finish an interrupted run."""
    if not options.resume_dir:
        run = render(spark, _load_settings(spark, options), options.output_dir)
    elif (
        options.input_file is None
        and options.zoom is None
        and options.line_width is None
    ):
        run = resume_run(spark, options.resume_dir, box=_get_bbox(options))
    else:
        raise ValueError("a resumed run keeps its recorded input, zoom and line width")
    print(run.path)


def _post_process(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a run's lower zooms, map images and band rasters."""
    export_options = {
        name: getattr(options, name)
        for name in ("geotiffs", "zarr", "mosaic", "clean_levels")
    }
    images_df = post_process(
        spark,
        options.run_dir,
        options.base_zoom,
        **_get_style_options(spark, options),
        **export_options,
    )
    print(f"{options.run_dir}/png: {images_df.count()} images")


def _post_process_zarr(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the lower zooms and map images of a run that is kept as one Zarr store per tile."""
    images_df = post_process_zarr(
        spark, options.run_dir, options.base_zoom, **_get_style_options(spark, options)
    )
    print(f"{options.run_dir}/png: {images_df.count()} images")


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Post-process a run of counts so that later runs can be added to it."""
    _print_edition_summary(publish(spark, options.run_dir))


def _republish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the counts of another run to a published one, redrawing only the images that change."""
    latest_edition = Edition.latest(RunFolder(spark, options.run_dir))
    incoming_run = RunFolder(spark, options.delivery_dir)
    if incoming_run.counts.tile_size != latest_edition.run.counts.tile_size:
        raise ValueError("the delivery has another tile size than the published run")
    counts_df = incoming_run.counts.read(latest_edition.base_zoom)
    _print_edition_summary(
        republish(
            spark,
            options.run_dir,
            options.name or files.get_qualified_uri(spark, incoming_run.path),
            counts_df,
        )
    )


def _print_edition_summary(edition: Edition) -> None:
    action_counts = (
        edition.tiles().groupBy("action").count().orderBy("action").collect()
    )
    print(
        f"{edition.path}: {', '.join(f'{count} {action}' for action, count in action_counts)}"
    )


def _get_style_options(spark: SparkSession, options: argparse.Namespace) -> dict:
    palette = (
        get_palette(read_config(spark, options.config_file))
        if options.config_file
        else None
    )
    return {"palette": palette, "scale": options.scale, "log_scale": not options.linear}


def _make_map(spark: SparkSession, options: argparse.Namespace) -> None:
    """Preprocess, render and post-process in one go."""
    print(
        f"{options.output_dir}: {make_map(spark, _load_settings(spark, options), options.output_dir).count()} images"
    )


def _import_cells(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sum a table of stored tile cells into a run folder that can be post-processed."""
    print(
        import_cells(
            spark, options.input_file, options.output_dir, options.base_zoom
        ).path
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a streaming job up to date with the files in an inbox, once or for good."""
    job = _build_streaming_job(spark, options)
    if options.every:
        start_stream(
            spark, job, options.inbox, options.every, options.files_per_batch
        ).awaitTermination()
    else:
        run_available_now(spark, job, options.inbox, options.files_per_batch)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result_df = get_builtin_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _get_bbox(options: argparse.Namespace) -> Box | None:
    return Box(*options.bbox) if options.bbox else None


def _load_settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    overrides = {
        "input_file": options.input_file,
        "zoom": options.zoom,
        "line_width": options.line_width,
    }
    return Settings.from_config(
        read_config(spark, options.config_file), box=_get_bbox(options), **overrides
    )


def _build_streaming_job(
    spark: SparkSession, options: argparse.Namespace
) -> StreamingJob:
    output_dir = options.output_dir
    zoom = options.zoom
    canvas = (
        Canvas.covering(_get_bbox(options), zoom)
        if options.bbox
        else Canvas.world(zoom)
    )
    match options.job:
        case "tracks":
            return LiveTrackStore(spark, output_dir)
        case "density":
            return LiveDensity(spark, output_dir, canvas)
        case "lines":
            return LiveLines(spark, output_dir, canvas)
        case "pyramid":
            return LivePyramid(spark, output_dir, zoom)
        case "activity":
            return HourlyActivity(spark, output_dir, zoom)
        case "progress":
            return RunProgress(spark, output_dir)
        case "visits" if options.regions:
            return RegionVisits(
                spark,
                output_dir,
                filter_valid_regions(spark.read.parquet(options.regions)),
            )
    raise ValueError(f"following {options.job} needs --regions")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakemap", description="Vessel-track density maps on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *aliases: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, aliases=aliases, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master",
            help="Spark master; by default that of spark-submit, or all local cores",
        )
        return subparser

    _add_preprocess_options(add_command("preprocess", _preprocess))
    render_parser = add_command("render", _render)
    _add_drawing_options(render_parser)
    render_parser.add_argument(
        "--resume-dir", help="run folder to finish with its recorded settings"
    )
    _add_post_process_options(
        add_command("post-process", _post_process, "post_process")
    )
    _add_drawing_options(add_command("make-map", _make_map))
    _add_streaming_options(add_command("follow", _follow))

    _add_image_options(
        add_command("post-process-zarr", _post_process_zarr), needs_zoom=True
    )
    add_command("publish", _publish).add_argument(
        "--run-dir", required=True, help="run folder"
    )

    republish_parser = add_command("republish", _republish)
    republish_parser.add_argument(
        "--run-dir", required=True, help="published run folder"
    )
    republish_parser.add_argument(
        "--delivery-dir", required=True, help="run folder with the counts to add"
    )
    republish_parser.add_argument(
        "--name", help="what tells this delivery from all others; by default its folder"
    )

    export_parser = add_command("export-tracks", _export_tracks)
    index_parser = add_command("index-hulls", _index_hulls)
    density_parser = add_command("area-density", _area_density)
    for subparser in (export_parser, index_parser, density_parser):
        subparser.add_argument(
            "--input-file",
            required=True,
            help="track store, or a delivery in one coordinate system",
        )
        subparser.add_argument("--output-file", required=True, help="folder to write")
    export_parser.add_argument(
        "--crs", default=Crs.WGS84.value, help="system to write, such as EPSG:32618"
    )
    export_parser.add_argument(
        "--native", action="store_true", help="write coordinate lists instead of WKB"
    )
    density_parser.add_argument(
        "--crs", required=True, help="equal-area system, such as EPSG:3035"
    )
    density_parser.add_argument(
        "--cell-m", type=float, default=1000, help="side of a cell in metres"
    )
    density_parser.add_argument(
        "--by",
        nargs="*",
        default=[],
        help="columns to keep apart, such as the vessel class",
    )
    index_parser.add_argument(
        "--zoom", type=int, default=7, help="zoom of the tiles that are the buckets"
    )

    packages_parser = add_command("preprocess-packages", _preprocess_packages)
    packages_parser.add_argument(
        "--input-file", required=True, help="Parquet table of package_id and content"
    )
    packages_parser.add_argument(
        "--output-file", required=True, help="folder of the track store"
    )

    archive_parser = add_command("archive", _archive)
    archive_parser.add_argument(
        "--input-files",
        required=True,
        nargs="+",
        help="WKB Parquet, GeoParquet or GeoPackages",
    )
    archive_parser.add_argument(
        "--output-file", required=True, help="folder of the track store"
    )

    import_parser = add_command("import-cells", _import_cells)
    import_parser.add_argument(
        "--input-file", required=True, help="Parquet table of cells"
    )
    import_parser.add_argument(
        "--output-dir", default="rendered", help="where the run folder is made"
    )
    import_parser.add_argument(
        "--base-zoom", type=int, required=True, help="zoom of the cells to take"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder with one NAME.parquet per table"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, first rows are shown",
    )
    return parser


def _add_preprocess_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input-file", required=True, help="WKB Parquet, GeoParquet or GeoPackage"
    )
    parser.add_argument(
        "--output-file", required=True, help="folder of the track store"
    )
    parser.add_argument(
        "--crs",
        default=Crs.NAD83.value,
        help="for input that declares none, such as EPSG:32618",
    )
    parser.add_argument(
        "--bbox",
        nargs=4,
        type=float,
        metavar=_BBOX_METAVARS,
        help="keep only tracks whose extent meets it",
    )
    parser.add_argument(
        "--first-files",
        "--partitions",
        type=int,
        help="trial run on this many input files",
    )
    parser.add_argument(
        "--file-count",
        type=int,
        help="number of files to write; by default Spark sizes them",
    )


def _add_drawing_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--config-file", default="config.toml", help="settings file")
    parser.add_argument(
        "--output-dir", default="rendered", help="where the run folder is made"
    )
    parser.add_argument("--input-file", help="overrides the settings file")
    parser.add_argument(
        "--bbox",
        nargs=4,
        type=float,
        metavar=_BBOX_METAVARS,
        help="overrides the settings file",
    )
    parser.add_argument("--zoom", type=int, help="overrides the settings file")
    parser.add_argument("--line-width", type=float, help="overrides the settings file")


def _add_image_options(
    parser: argparse.ArgumentParser, needs_zoom: bool = False
) -> None:
    parser.add_argument("--run-dir", required=True, help="run folder")
    parser.add_argument(
        "--base-zoom",
        type=int,
        required=needs_zoom,
        help="the zoom that the run was rendered at",
    )
    parser.add_argument(
        "--config-file", help="settings file whose [style] replaces the run's own"
    )
    parser.add_argument(
        "--scale",
        choices=SCALES,
        default=SCALES[0],
        help="the total that gets the last colour",
    )
    parser.add_argument(
        "--linear",
        action="store_true",
        help="scale linearly instead of logarithmically",
    )


def _add_post_process_options(parser: argparse.ArgumentParser) -> None:
    _add_image_options(parser)
    parser.add_argument(
        "--mosaic",
        action="store_true",
        help="also export all zooms as one Cloud Optimized GeoTIFF",
    )
    parser.add_argument(
        "--geotiffs",
        "--cogs",
        action="store_true",
        help="also export the base zoom as GeoTIFFs",
    )
    parser.add_argument(
        "--zarr", action="store_true", help="also export the base zoom as a Zarr group"
    )
    parser.add_argument(
        "--clean-levels",
        "--clean-intermediate",
        action="store_true",
        help="keep no count levels below the base zoom",
    )


def _add_streaming_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=STREAMING_JOBS)
    parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--output-dir",
        required=True,
        help="folder of the job's result, state and progress",
    )
    parser.add_argument("--zoom", type=int, default=7, help="zoom of the result")
    parser.add_argument(
        "--bbox",
        nargs=4,
        type=float,
        metavar=_BBOX_METAVARS,
        help="area to draw; by default the whole map",
    )
    parser.add_argument(
        "--regions", help="Parquet table of the regions whose visits are followed"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
