"""Forecasting daily departures per tile.

Most tiles have too few tracks to estimate their own seasonality. So one calendar curve, day-of-week effects times
annual seasonality, is fitted to all tiles together, and each tile scales it by its own recent traffic.
Both are fitted to the raw counts with a robust loss, so that one-off events such as a regatta have little influence.
"""

import math
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.functions import clock, grid
from wakemap.sources.scratch import materialise

# Candidate lookback windows per tile. Weights decay exponentially, with a half-life of a third of the window.
LOOKBACK_DAYS = (7, 28, 365)
# Shrinkage prior: at this many expected departures, a tile's weekday effect has the same weight as the global one.
WEEKDAY_PRIOR = 100.0
# Beyond this many standard deviations, the loss grows logarithmically with the residual instead of quadratically.
OUTLIER_THRESHOLD = 3.0

_DAYS_PER_WEEK = 7
_DAYS_PER_YEAR = 365.25
_RIDGE_PENALTY = 1.0
_IRLS_ITERATIONS = 30
# Relative day-to-day variation in traffic, on top of Poisson noise.
_DAILY_RELATIVE_STDDEV = 0.1


def count_daily_departures(tracks: DataFrame, zoom: int) -> DataFrame:
    """Count measured tracks, as ``actual``, by the tile of their first vertex and their UTC ``start_date``."""
    tiles_per_side = grid.tiles_per_side(zoom)
    keys = {
        "tx": grid.cell_x("start_x", tiles_per_side).cast("int"),
        "ty": grid.cell_y("start_y", tiles_per_side).cast("int"),
        "start_date": clock.utc_date("start_time"),
    }
    return (
        tracks.filter("start_time IS NOT NULL")
        .withColumns(keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("actual"))
    )


def forecast_departures(
    daily: DataFrame, first_day: date, last_day: date, days_ahead: int
) -> DataFrame:
    """Return ``forecast`` and ``actual`` for the days after ``last_day``, for each tile in the training data."""
    training_days = (last_day - first_day).days + 1
    in_period = F.col("start_date").between(first_day, last_day + timedelta(days_ahead))
    daily = materialise(daily.filter(in_period), "departures")
    with_day_index = daily.withColumn("day", F.datediff("start_date", F.lit(first_day)))
    training = with_day_index.filter(F.col("day") < training_days)

    # This collects one row per calendar day, regardless of the number of tracks and tiles.
    day_totals = dict(training.groupBy("day").agg(F.sum("actual")).collect())
    curve = _fit_calendar_curve(
        np.array([day_totals.get(day, 0) for day in range(training_days)]), days_ahead
    )
    tile_factors = _fit_tile_factors(training, curve[:training_days])

    horizon = tile_factors.select(
        "*", F.posexplode(F.lit(curve[training_days:].tolist())).alias("lead", "curve")
    )
    forecasts = horizon.withColumns(
        {
            "start_date": F.date_add(F.lit(last_day), F.col("lead") + 1),
            "forecast": F.col("curve")
            * F.col("factors")[(F.col("lead") + training_days) % _DAYS_PER_WEEK],
        }
    )
    with_actuals = forecasts.join(daily, ["tx", "ty", "start_date"], "left").fillna(
        {"actual": 0}
    )
    return with_actuals.select("tx", "ty", "start_date", "actual", "forecast")


def _fit_tile_factors(training: DataFrame, curve: np.ndarray) -> DataFrame:
    """Fit each tile's curve multiplier for each day of the week. Expects at most one row per tile and day."""

    @F.arrow_udf("array<double>")
    def fit_factors(histories: pa.Array) -> pa.Array:
        counts = np.zeros((len(histories), len(curve)))
        day, actual = (field.to_numpy() for field in histories.flatten().flatten())
        counts[np.repeat(np.arange(len(histories)), histories.value_lengths()), day] = (
            actual
        )
        return pa.array(list(_fit_weekday_factors(counts, curve)))

    histories = training.groupBy("tx", "ty").agg(
        F.collect_list(F.struct("day", "actual")).alias("history")
    )
    return histories.select("tx", "ty", fit_factors("history").alias("factors"))


def _fit_weekday_factors(counts: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Fit each tile's weekday factors on the longest lookback consistent with its last week, to track level shifts."""
    days = np.arange(len(curve))
    last_week_level = np.median(
        (counts / curve)[:, -_DAYS_PER_WEEK:], axis=1, keepdims=True
    )
    level = weights = None
    for lookback in LOOKBACK_DAYS:
        age = days[::-1] / lookback
        window_level, window_weights = _fit_robust_level(
            counts, curve, 0.5 ** (3 * age) * (age < 1)
        )
        is_consistent = (
            np.abs(window_level - last_week_level)
            <= OUTLIER_THRESHOLD * _expected_stddev(window_level) / 2
        )
        level = (
            window_level
            if level is None
            else np.where(is_consistent, window_level, level)
        )
        weights = (
            window_weights
            if weights is None
            else np.where(is_consistent, window_weights, weights)
        )
    weekday_mask = days[:, None] % _DAYS_PER_WEEK == np.arange(_DAYS_PER_WEEK)
    observed = (weights * counts) @ weekday_mask
    expected = (weights * level * curve) @ weekday_mask
    return level * (observed + WEEKDAY_PRIOR) / (expected + WEEKDAY_PRIOR)


def _fit_robust_level(
    counts: np.ndarray, curve: np.ndarray, decay_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each tile's curve multiplier with the robust loss, and return it with the final per-day weights."""
    weights = np.broadcast_to(decay_weights, counts.shape)
    for _ in range(_IRLS_ITERATIONS):
        level = (weights * counts).sum(axis=1, keepdims=True) / (weights * curve).sum(
            axis=1, keepdims=True
        )
        weights = decay_weights * _robust_weights(
            counts - level * curve, _expected_stddev(level * curve)
        )
    return level, weights


def _fit_calendar_curve(totals: np.ndarray, days_ahead: int) -> np.ndarray:
    """Estimate relative traffic for the training and forecast days by robust regression on the log totals."""
    days = np.arange(len(totals) + days_ahead)
    angle = 2 * math.pi * days / _DAYS_PER_YEAR
    design = np.column_stack(
        [
            days[:, None] % _DAYS_PER_WEEK == np.arange(_DAYS_PER_WEEK),
            np.cos(angle),
            np.sin(angle),
        ]
    )
    train_design = design[: len(totals)]
    log_totals = np.log1p(totals)
    weights = np.ones(len(totals))
    for _ in range(_IRLS_ITERATIONS):
        centred = log_totals - np.average(log_totals, weights=weights)
        weighted = train_design.T * weights
        coefficients = np.linalg.solve(
            weighted @ train_design + _RIDGE_PENALTY * np.eye(design.shape[1]),
            weighted @ centred,
        )
        residuals = centred - train_design @ coefficients
        weights = _robust_weights(
            residuals, max(np.median(np.abs(residuals)), _DAILY_RELATIVE_STDDEV)
        )
    return np.exp(design @ coefficients)


def _expected_stddev(expected: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + expected + (_DAILY_RELATIVE_STDDEV * expected) ** 2)


def _robust_weights(residuals: np.ndarray, scale: np.ndarray | float) -> np.ndarray:
    return 1 / np.maximum(1, np.abs(residuals) / (OUTLIER_THRESHOLD * scale)) ** 2
