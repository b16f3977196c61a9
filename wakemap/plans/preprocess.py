"""Preprocess job: ingest raw tracks into a track store."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wakemap.canvas import Box
from wakemap.functions.mercator import Crs
from wakemap.operators.tracks import get_crs
from wakemap.sources import files
from wakemap.sources.package_table import SUPPORTED_EPSG_CODES, extract_package_features
from wakemap.sources.scratch import materialise
from wakemap.sources.track_store import TrackStore
from wakemap.sources.tracks import Delivery, to_tracks, read_delivery

log = logging.getLogger(__name__)


def preprocess(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    box: Box | None = None,
    assumed_crs: Crs = Crs.NAD83,
    first_files: int | None = None,
    file_count: int | None = None,
) -> TrackStore:
    """Validate, reproject and spatially sort the tracks at ``source`` into a store at ``target``.

    Each file is read using its declared encoding and CRS. Invalid rows, and all rows from files with an unknown CRS,
    are quarantined with a reason and never fail the job. A rerun overwrites the store, but a ``target`` with any
    other content is rejected.

    ``box`` keeps only tracks whose extent intersects it, without clipping them. ``assumed_crs`` applies to input with
    no declared CRS, ``first_files`` limits the input for a trial run, and ``file_count`` sets the output file count.
    ``source`` may itself be a store, which allows one written by a streaming job to be spatially sorted.
    """
    store = _open_target_store(spark, target, source)
    track_sets, rejected = _read_delivery(spark, source, assumed_crs, first_files, box)
    store.write(*track_sets, file_count=file_count, rejected=rejected)
    return store


def preprocess_sources(
    spark: SparkSession,
    sources: Mapping[str, str],
    target: str,
    assumed_crs: Mapping[str, Crs] | None = None,
) -> TrackStore:
    """Preprocess several named sources into one store, keeping all their attributes and adding ``table_name``.

    Each file is read using its declared CRS. Plain WKB is assumed to be in degrees unless ``assumed_crs`` overrides
    the CRS for that source.
    """
    store = _open_target_store(spark, target, *sources.values())
    combined = Delivery([], [])
    for name, path in sources.items():
        for combined_dfs, source_dfs in zip(
            combined,
            _read_delivery(spark, path, (assumed_crs or {}).get(name, Crs.NAD83)),
            strict=True,
        ):
            combined_dfs.extend(
                df.withColumn("table_name", F.lit(name)) for df in source_dfs
            )
    store.write(*combined.track_sets, rejected=combined.rejected)
    return store


def preprocess_packages(spark: SparkSession, source: str, target: str) -> TrackStore:
    """Preprocess a table of whole GeoPackage files. Unusable packages are quarantined as rows without a ``fid``.

    Features are materialised before their geometries are decoded, so that a large file is spread across tasks.
    """
    store = _open_target_store(spark, target, source)
    features = materialise(
        extract_package_features(spark.read.parquet(source)), "features"
    )
    valid = features.filter("reason IS NULL")
    track_sets = [
        to_tracks(valid.filter(f"source_epsg = {code}"), crs=Crs(f"EPSG:{code}"))
        for code in SUPPORTED_EPSG_CODES
    ]
    rejected = features.filter("reason IS NOT NULL").withColumnRenamed(
        "shape", "rejected_shape"
    )
    store.write(*track_sets, rejected=[rejected])
    return store


def _read_delivery(
    spark: SparkSession,
    source: str,
    assumed_crs: Crs,
    first_files: int | None = None,
    box: Box | None = None,
) -> Delivery:
    if (source_store := TrackStore(spark, source)).exists():
        return Delivery(
            [source_store.tracks(near=box.in_metres() if box else None)], []
        )
    delivery = read_delivery(spark, source, assumed_crs, first_files, box)
    log.info(
        "preprocessing %s (%s)",
        source,
        ", ".join(get_crs(tracks).value for tracks in delivery.track_sets),
    )
    if delivery.rejected:
        log.warning(
            "some files of %s are in unknown systems or hold no lines; see the quarantine",
            source,
        )
    return delivery


def _open_target_store(spark: SparkSession, target: str, *sources: str) -> TrackStore:
    target_uri, *source_uris = (
        f"{files.get_qualified_uri(spark, path).rstrip('/')}/"
        for path in (target, *sources)
    )
    if any(uri.startswith(target_uri) for uri in source_uris):
        raise ValueError(f"{target} cannot be rewritten from its own files")
    return TrackStore(spark, target)
