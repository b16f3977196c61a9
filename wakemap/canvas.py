"""Bounding boxes and tile ranges that define a job's spatial extent."""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from wakemap.functions.grid import TILE_SIZE
from wakemap.functions.mercator import WORLD_WIDTH_M, project
from wakemap.functions.planar import Rectangle

# Line rasterisation multiplies pairs of pixel coordinates; this limit prevents 64-bit overflow.
MAX_MAP_PIXELS = 2**30


@dataclass(frozen=True)
class Box:
    """A geographic bounding box in degrees."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self):
        if not (
            -180 <= self.west < self.east <= 180
            and -90 <= self.south < self.north <= 90
        ):
            raise ValueError(
                f"{self} needs west < east within ±180 and south < north within ±90"
            )

    def in_degrees(self) -> Rectangle:
        """Return the bounds as a rectangle in degrees."""
        return Rectangle(
            float(self.west), float(self.south), float(self.east), float(self.north)
        )

    def in_metres(self) -> Rectangle:
        """Project the bounds with the same transform as track vertices, so boundary vertices stay on the boundary."""
        x, y = project(
            np.array([self.west, self.east], float),
            np.array([self.south, self.north], float),
        )
        return Rectangle(float(x[0]), float(y[0]), float(x[1]), float(y[1]))


@dataclass(frozen=True)
class Canvas:
    """A rectangular tile range at one zoom level, with inclusive bounds."""

    zoom: int
    first_tx: int
    first_ty: int
    last_tx: int
    last_ty: int
    tile_size: int = TILE_SIZE

    def __post_init__(self):
        if self.tile_size < 1:
            raise ValueError(f"tile_size must be at least 1, not {self.tile_size}")
        if (
            not 0
            <= self.zoom
            <= (max_zoom := (MAX_MAP_PIXELS // self.tile_size).bit_length() - 1)
        ):
            raise ValueError(f"zoom must lie in 0..{max_zoom}, not {self.zoom}")

    @classmethod
    def world(cls, zoom: int, tile_size: int = TILE_SIZE) -> "Canvas":
        """Return a canvas covering the whole map."""
        return cls(zoom, 0, 0, 2**zoom - 1, 2**zoom - 1, tile_size)

    @classmethod
    def covering(cls, bbox: Box, zoom: int, tile_size: int = TILE_SIZE) -> "Canvas":
        """Return the canvas from the bounding box's north-west tile to its south-east tile."""
        xmin, ymin, xmax, ymax = bbox.in_metres()
        tiles_per_side = 2**zoom
        tile_bounds = (
            math.floor((0.5 + metres / WORLD_WIDTH_M) * tiles_per_side)
            for metres in (xmin, -ymax, xmax, -ymin)
        )
        return cls(
            zoom,
            *(min(max(bound, 0), tiles_per_side - 1) for bound in tile_bounds),
            tile_size,
        )

    @property
    def tiles(self) -> int:
        return max(0, self.last_tx - self.first_tx + 1) * max(
            0, self.last_ty - self.first_ty + 1
        )

    @property
    def map_pixels(self) -> int:
        """Side length of the whole map in pixels."""
        return self.tile_size << self.zoom

    @property
    def pixel_window(self) -> tuple[int, int, int, int]:
        """Inclusive pixel bounds as (first column, first row, last column, last row)."""
        size = self.tile_size
        return (
            self.first_tx * size,
            self.first_ty * size,
            (self.last_tx + 1) * size - 1,
            (self.last_ty + 1) * size - 1,
        )

    def in_metres(self, margin_px: float = 0) -> Rectangle:
        """Return the extent in metres, buffered by ``margin_px`` pixels on each side."""
        left, top, right, bottom = self.pixel_window
        edges = (
            left - margin_px,
            bottom + 1 + margin_px,
            right + 1 + margin_px,
            top - margin_px,
        )
        west, south, east, north = (
            (edge / self.map_pixels - 0.5) * WORLD_WIDTH_M for edge in edges
        )
        return Rectangle(west, -south, east, -north)

    def at_zoom(self, zoom: int) -> "Canvas":
        """Return the same extent at ``zoom``, which must be at least the current zoom level."""
        factor = 1 << (zoom - self.zoom)
        last_tx = (self.last_tx + 1) * factor - 1
        last_ty = (self.last_ty + 1) * factor - 1
        return Canvas(
            zoom,
            self.first_tx * factor,
            self.first_ty * factor,
            last_tx,
            last_ty,
            self.tile_size,
        )

    def strips(self, max_strips: int) -> list["Canvas"]:
        """Split into at most ``max_strips`` north-south strips of roughly equal width."""
        num_columns = self.last_tx - self.first_tx + 1
        return self.cut(
            "tx",
            (self.first_tx + num_columns * i // max_strips for i in range(max_strips)),
        )

    def cut(self, axis: str, split_points: Iterable[int]) -> list["Canvas"]:
        """Split before the given tile columns (``tx``) or rows (``ty``), which must be within the canvas."""
        first_field = f"first_{axis}"
        last_field = f"last_{axis}"
        edges = sorted(
            {getattr(self, first_field), *split_points, getattr(self, last_field) + 1}
        )
        return [
            replace(self, **{first_field: start, last_field: stop - 1})
            for start, stop in pairwise(edges)
        ]

    def without(self, other: "Canvas") -> list["Canvas"]:
        """Subtract another canvas and return the difference as at most four rectangles."""
        intersection = replace(
            self,
            first_tx=max(self.first_tx, other.first_tx),
            first_ty=max(self.first_ty, other.first_ty),
            last_tx=min(self.last_tx, other.last_tx),
            last_ty=min(self.last_ty, other.last_ty),
        )
        if not intersection.tiles:
            return [self]
        remaining_parts = (
            replace(self, last_tx=intersection.first_tx - 1),
            replace(
                intersection, first_ty=self.first_ty, last_ty=intersection.first_ty - 1
            ),
            replace(
                intersection, first_ty=intersection.last_ty + 1, last_ty=self.last_ty
            ),
            replace(self, first_tx=intersection.last_tx + 1),
        )
        return [part for part in remaining_parts if part.tiles]
