"""Validate that every pyramid level has the same sum as the base level, using metrics collected during the write."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

SumsByZoom = dict[int, int | float]

# Floating-point sums vary slightly with summation order. Integer counts must match exactly.
_RELATIVE_TOLERANCE = 1e-9


class LevelSumMismatchError(ValueError):
    """Raised when levels were not committed because their sums differ from the base level's."""

    def __init__(self, zooms: Iterable[int]):
        self.zooms = sorted(zooms)
        super().__init__(
            f"the sums of zooms {self.zooms} differ from that of their base; they were not committed"
        )


def watched(
    rows: DataFrame, value: str, zooms: Iterable[int]
) -> tuple[DataFrame, Callable[[], SumsByZoom]]:
    """Return ``rows`` with an observation attached, and a function that returns the per-zoom sums after the write.

    This needs no extra scan. Tasks rerun after an executor is lost are double-counted, so confirm a mismatch with
    ``compute_level_sums`` before rejecting a level.
    """
    observation = Observation()
    return rows.observe(
        observation, *_sum_expressions(value, zooms)
    ), lambda: _parse_zoom_sums(observation.get)


def compute_level_sums(rows: DataFrame, value: str, zooms: Iterable[int]) -> SumsByZoom:
    """Compute the sum of ``value`` for each zoom level in a separate scan."""
    return _parse_zoom_sums(rows.agg(*_sum_expressions(value, zooms)).first().asDict())


def find_mismatched_zooms(sums: SumsByZoom, base_zoom: int) -> set[int]:
    """Return the zoom levels whose sum differs from the base level's."""
    base_sum = sums[base_zoom]
    if isinstance(base_sum, int):
        return {zoom for zoom, total in sums.items() if total != base_sum}
    return {
        zoom
        for zoom, total in sums.items()
        if not math.isclose(total, base_sum, rel_tol=_RELATIVE_TOLERANCE)
    }


def _sum_expressions(value: str, zooms: Iterable[int]) -> list[Column]:
    return [
        F.expr(f"coalesce(sum(if(zoom = {zoom}, {value}, 0)), 0) AS `{zoom}`")
        for zoom in zooms
    ]


def _parse_zoom_sums(metrics: dict[str, int | float]) -> SumsByZoom:
    return {int(zoom): total for zoom, total in metrics.items()}
