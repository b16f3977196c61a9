"""Minimum covariance determinant (MCD) estimation for any number of groups, using only DataFrame functions.

The MCD estimate is the mean and covariance of the subset, a fixed fraction of a group's rows, whose covariance has the
smallest determinant. It is approximated with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select
the rows closest to the current estimate and refit on them. Each step is one aggregation over all rows, so no group is
sorted or collected, and the estimates stay in a DataFrame.

Covariance estimates are unreliable for small groups, so every step shrinks its estimate toward a prior, as in
regularised MCD (Boudt et al., 2020).
"""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakemap.operators.joins import is_broadcastable, salted_join
from wakemap.sources.scratch import materialise

# An estimate has converged once a step reduces its log-determinant by less than this.
TOLERANCE = 0.01

# Rows are ranked by log-scale distance bins, with this many bins per factor of e.
_DISTANCE_BINS = 32
# Values are rounded to multiples of this. That makes their sums exact in any order, and keeps their
# cardinality low enough for exact quartiles.
_QUANTISATION_STEP = 2.0**-9
_NORMAL_INTERQUARTILE_RANGE = 1.349


def fit_groups(
    points: DataFrame,
    std_floors: Mapping[str, float],
    support_fraction: float,
    priors: DataFrame | None = None,
    prior_rows: int = 0,
) -> DataFrame:
    """Fit a robust ``centre`` and Cholesky ``factor`` for each ``group``, using ``support_fraction`` of its rows.

    ``std_floors`` maps each feature column to a standard deviation that is added to the estimate, to keep it invertible
    when a feature is constant. A group of n rows has weight n / (n + ``prior_rows``) against its row in ``priors``,
    which defaults to the empirical mean and covariance of the whole group. The search is initialised both from the
    prior and from medians and quartiles, and the estimate with the lower ``log_determinant`` is returned.
    """
    dims = range(len(std_floors))
    quantised = (
        F.rint(F.col(name) / _QUANTISATION_STEP) * _QUANTISATION_STEP
        for name in std_floors
    )
    points = points.select(
        "group", *(value.alias(f"x{i}") for i, value in enumerate(quantised))
    )
    variances = [std**2 for std in std_floors.values()]
    # Correct for the central subset of a normal distribution having a lower variance than the full distribution.
    consistency_factor = support_fraction / chi_square_probability(
        chi_square_quantile(support_fraction, len(dims)), len(dims) + 2
    )

    if priors is None:
        priors = _with_cholesky_factor(
            _estimate_from_moments(
                points.groupBy("group").agg(*_moment_aggregates(dims)), dims, 1.0
            ),
            variances,
        )
    weights = points.groupBy("group").agg(
        (F.count("*") / (F.count("*") + prior_rows)).alias("weight")
    )
    targets = priors.select("group", F.struct("centre", "factor").alias("prior")).join(
        weights, "group"
    )
    targets = materialise(targets, "priors")
    # There are at most two estimates per prior, so one size check decides the strategy for every join.
    can_broadcast = is_broadcastable(targets.union(targets))

    def join_on_group(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return (
            df.join(F.broadcast(lookup_df), "group")
            if can_broadcast
            else salted_join(df, lookup_df, ["group"])
        )

    def regularise(estimates: DataFrame) -> DataFrame:
        with_priors = estimates.join(
            F.broadcast(targets) if can_broadcast else targets, "group"
        )
        return _with_cholesky_factor(_shrink_to_prior(with_priors, dims), variances)

    initial_df = targets.select("group", F.lit("prior").alias("start"), "prior.*")
    initial_df = initial_df.unionByName(
        regularise(_estimate_from_quartiles(points, dims)).drop("log_determinant")
    )
    # The initial estimates are not fitted to a subset of the rows, so the first step always counts as an improvement.
    active_df = materialise(initial_df, "estimates").withColumn(
        "log_determinant", F.lit(math.inf)
    )
    history = []
    while not (history and active_df.isEmpty()):
        moments = _compute_subset_moments(
            join_on_group(points, active_df), dims, support_fraction
        )
        history.append(
            materialise(
                regularise(_estimate_from_moments(moments, dims, consistency_factor)),
                "estimates",
            )
        )
        active_df = (
            history[-1]
            .filter(F.expr("earlier - log_determinant") > TOLERANCE)
            .drop("earlier")
        )
    best = F.min(F.struct("log_determinant", "centre", "factor")).alias("best")
    return (
        reduce(DataFrame.unionByName, history)
        .groupBy("group")
        .agg(best)
        .select("group", "best.*")
    )


def squared_distance(values: list[Column], centre: Column, factor: Column) -> Column:
    """Compute the squared Mahalanobis distance from ``centre`` by forward substitution with the Cholesky ``factor``."""
    whitened: list[Column] = []
    for i, value in enumerate(values):
        partial_sum = sum(
            factor[i][j] * component for j, component in enumerate(whitened)
        )
        whitened.append((value - centre[i] - partial_sum) / factor[i][i])
    return sum(F.pow(value, 2) for value in whitened)


def chi_square_probability(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value``, using the series expansion of the incomplete gamma function."""
    half = value / 2
    shapes = (dof / 2 + term for term in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_probability`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_probability(middle, dof) < probability
            else (low, middle)
        )
    return high


def _compute_subset_moments(
    points: DataFrame, dims: range, support_fraction: float
) -> DataFrame:
    """Aggregate the moments of the rows closest to each estimate. The bin at the cutoff is weighted proportionally."""
    distance = squared_distance(
        [F.col(f"x{i}") for i in dims], F.col("centre"), F.col("factor")
    )
    keys = ["group", "start", "earlier"]
    bins_df = points.withColumnRenamed("log_determinant", "earlier")
    bins_df = bins_df.groupBy(
        *keys, F.floor(F.log1p(distance) * _DISTANCE_BINS).alias("ring")
    ).agg(*_moment_aggregates(dims))
    window = Window.partitionBy("group", "start")
    preceding_rows = F.sum("rows").over(window.orderBy("ring")) - F.col("rows")
    remaining_rows = (
        F.greatest(F.floor(F.sum("rows").over(window) * support_fraction), F.lit(1))
        - preceding_rows
    )
    subset_df = bins_df.withColumn(
        "share", F.least(remaining_rows / F.col("rows"), F.lit(1.0))
    ).filter("share > 0")
    weighted_sums = (
        F.expr(f"sum(share * {name}) AS {name}")
        for name in bins_df.drop(*keys, "ring").columns
    )
    return subset_df.groupBy(*keys).agg(*weighted_sums)


def _moment_aggregates(dims: range) -> list[Column]:
    products = (
        f"sum(x{i} * x{j}) AS sum{i}_{j}"
        for j, i in combinations_with_replacement(dims, 2)
    )
    return [
        *map(
            F.expr,
            ["count(*) AS rows", *(f"sum(x{i}) AS sum{i}" for i in dims), *products],
        )
    ]


def _estimate_from_moments(
    moments: DataFrame, dims: range, consistency_factor: float
) -> DataFrame:
    """Convert moments to a ``centre`` and the lower triangle of a covariance matrix."""
    keys = (
        f"`{name}`"
        for name in moments.columns
        if name != "rows" and not name.startswith("sum")
    )
    centre = ", ".join(f"sum{i} / rows" for i in dims)
    covariance = (
        f"(sum{i}_{j} - sum{i} * sum{j} / rows) / rows * {consistency_factor}D AS c{i}_{j}"
        for j, i in combinations_with_replacement(dims, 2)
    )
    return moments.selectExpr(*keys, f"array({centre}) AS centre", *covariance)


def _estimate_from_quartiles(points: DataFrame, dims: range) -> DataFrame:
    """Build an outlier-resistant initial estimate: the medians, and a diagonal covariance from interquartile ranges."""
    quartiles = points.groupBy("group").agg(
        *(F.percentile(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in dims)
    )
    centre = ", ".join(f"q{i}[1]" for i in dims)
    variances = [
        f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_INTERQUARTILE_RANGE}D, 2)" for i in dims
    ]
    covariance = (
        f"{variances[i] if i == j else '0D'} AS c{i}_{j}"
        for j, i in combinations_with_replacement(dims, 2)
    )
    return quartiles.selectExpr(
        "`group`", "'quartiles' AS start", f"array({centre}) AS centre", *covariance
    )


def _shrink_to_prior(estimates: DataFrame, dims: range) -> DataFrame:
    """Shrink each centre and covariance toward its ``prior``, giving the estimate ``weight`` and the prior the rest."""
    centre = ", ".join(
        f"weight * centre[{i}] + (1 - weight) * prior.centre[{i}]" for i in dims
    )
    shrunk_columns = {"centre": F.expr(f"array({centre})")}
    for j, i in combinations_with_replacement(dims, 2):
        prior = " + ".join(
            f"prior.factor[{i}][{k}] * prior.factor[{j}][{k}]" for k in range(j + 1)
        )
        shrunk_columns[f"c{i}_{j}"] = F.expr(
            f"weight * c{i}_{j} + (1 - weight) * ({prior})"
        )
    return estimates.withColumns(shrunk_columns).drop("weight", "prior")


def _with_cholesky_factor(
    estimates: DataFrame, added_variances: list[float]
) -> DataFrame:
    """Replace the covariance columns with the Cholesky ``factor`` (lower-triangular rows) and ``log_determinant``."""
    dims = range(len(added_variances))
    for j, added_variance in enumerate(added_variances):
        residuals = {
            i: f"c{i}_{j}" + "".join(f" - c{i}_{k} * c{j}_{k}" for k in range(j))
            for i in dims[j:]
        }
        pivot = f"sqrt(greatest({residuals[j]}, 0D) + {added_variance}D)"
        factor_entries = {
            f"c{i}_{j}": F.expr(pivot if i == j else f"({residuals[i]}) / {pivot}")
            for i in residuals
        }
        estimates = estimates.withColumns(factor_entries)
    triangle = [[f"c{i}_{j}" for j in range(i + 1)] for i in dims]
    output_columns = {
        "factor": F.array(*(F.array(*row) for row in triangle)),
        "log_determinant": 2 * sum(F.log(row[-1]) for row in triangle),
    }
    return estimates.withColumns(output_columns).drop(
        *(name for row in triangle for name in row)
    )
