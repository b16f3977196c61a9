"""Render settings, as stored in a TOML file and in each run's record."""

import logging
import tomllib
from dataclasses import astuple, dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from wakemap.canvas import Box, Canvas
from wakemap.functions.grid import TILE_SIZE
from wakemap.functions.mercator import Crs
from wakemap.palettes import DEFAULT_PALETTE, PALETTES, Palette
from wakemap.sources import files

log = logging.getLogger(__name__)

MODES = ("auto", "count", "coverage")
COMBINE_METHODS = ("max", "sum")
_RENDER_KEYS = (
    "zoom",
    "tile_size",
    "line_width",
    "category_column",
    "mode",
    "combine",
    "strips",
)


@dataclass(frozen=True)
class Settings:
    """Input, extent and rendering options for a run.

    ``mode`` is ``count`` for integer hit counts or ``coverage`` for anti-aliased lines; ``auto`` selects ``count``
    if a category column is set or the line width is 0. ``combine`` aggregates the coverage of overlapping
    tracks by ``max`` or ``sum``. The map is rendered and committed in ``strips`` parts, so an
    interrupted run loses at most one of them; by default their number scales with the volume of tracks.
    ``assumed_crs`` applies to input that declares no CRS.
    """

    input_file: str
    box: Box
    zoom: int
    tile_size: int = TILE_SIZE
    line_width: float = 1
    category_column: str | None = None
    mode: str = "auto"
    combine: str = "max"
    strips: int | None = None
    palette: Palette = DEFAULT_PALETTE
    assumed_crs: Crs = Crs.NAD83

    def __post_init__(self):
        Canvas.world(self.zoom, self.tile_size)
        if self.mode not in MODES or self.combine not in COMBINE_METHODS:
            raise ValueError(
                f"mode must be one of {MODES} and combine one of {COMBINE_METHODS}"
            )
        if self.line_width < 0 or (self.mode == "coverage" and self.line_width == 0):
            raise ValueError(
                f"cannot draw {self.mode} with line_width {self.line_width}"
            )
        if self.strips is not None and self.strips < 1:
            raise ValueError(f"strips must be at least 1, not {self.strips}")

    @classmethod
    def from_config(cls, config: dict, **overrides) -> "Settings":
        """Build settings from a parsed settings file. Overrides that are not ``None`` take precedence."""
        data = config.get("data", {})
        visualization = config.get("visualization", {})
        file_values = {
            "input_file": data.get("input_file"),
            "assumed_crs": Crs(data["crs"]) if "crs" in data else None,
            "box": Box(*visualization["bbox"]) if "bbox" in visualization else None,
            "palette": get_palette(config),
            **{key: visualization.get(key) for key in _RENDER_KEYS},
        }
        merged = {
            name: value
            for name, value in (*file_values.items(), *overrides.items())
            if value is not None
        }
        if missing := [
            name for name in ("input_file", "box", "zoom") if name not in merged
        ]:
            raise ValueError(f"the settings lack {', '.join(missing)}")
        return cls(**merged)

    def to_config(self) -> dict:
        """Return the effective settings as a dict with the structure of a settings file."""
        colours, min_alpha, max_alpha = astuple(self.palette)
        return {
            "data": {"input_file": self.input_file, "crs": self.assumed_crs.value},
            "visualization": {
                "bbox": list(astuple(self.box)),
                **{key: getattr(self, key) for key in _RENDER_KEYS},
            },
            "style": {
                "colormap": list(colours),
                "min_alpha": min_alpha,
                "max_alpha": max_alpha,
            },
        }

    @property
    def canvas(self) -> Canvas:
        return Canvas.covering(self.box, self.zoom, self.tile_size)

    @property
    def draws_coverage(self) -> bool:
        return self.mode == "coverage" or (
            self.mode == "auto" and not self.category_column and self.line_width > 0
        )


def read_config(spark: SparkSession, path: str) -> dict:
    """Parse a TOML file from the local file system, falling back to the cluster's file system."""
    if Path(path).is_file():
        return tomllib.loads(Path(path).read_text("utf-8"))
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no settings file {path}")
    return tomllib.loads(files.read_text(spark, path))


def get_preset_path(name: str) -> str:
    """Return the path of a settings file bundled with the package."""
    return str(Path(__file__).parent / "presets" / f"{name}.toml")


def get_palette(config: dict) -> Palette:
    """Build the palette from ``[style]``, where ``colormap`` is a palette name or a list of colours."""
    style = config.get("style", {})
    colours = style.get("colormap", DEFAULT_PALETTE.colours)
    if isinstance(colours, str):
        if colours not in PALETTES:
            log.warning(
                "colormap %r is not one of %s; using the default",
                colours,
                sorted(PALETTES),
            )
        colours = PALETTES.get(colours, DEFAULT_PALETTE).colours
    return Palette(
        tuple(colours),
        **{key: style[key] for key in ("min_alpha", "max_alpha") if key in style},
    )
