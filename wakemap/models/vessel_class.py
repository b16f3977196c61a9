"""Vessel classification from hull dimensions and movement, time and location features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.functions import clock
from wakemap.functions.columns import UNKNOWN_CATEGORY, label_to_category
from wakemap.models.training import repartition_deterministically
from wakemap.sources.tables import cached

# Sentinel for a missing measurement. It is below all valid values, so a tree can split on it.
_MISSING_VALUE = -1.0


def is_labelled() -> Column:
    """Return whether a track's ``vessel_group`` is a known class."""
    return ~label_to_category("vessel_group").isin("", UNKNOWN_CATEGORY)


def train(
    tracks: DataFrame, trees: int = 20, max_depth: int = 7, seed: int = 0
) -> PipelineModel | None:
    """Fit a random forest to the measured tracks that have a label. Return ``None`` if there are none."""
    features = _build_features()
    examples = (
        tracks.filter(is_labelled())
        .withColumns(features)
        .select("vessel_group", *features)
    )
    with cached(repartition_deterministically(examples)) as training:
        if not training.count():
            return None
        label_indexer = StringIndexer(inputCol="vessel_group", outputCol="label").fit(
            training
        )
        stages = [
            label_indexer,
            VectorAssembler(inputCols=list(features), outputCol="features"),
            RandomForestClassifier(
                numTrees=trees,
                maxDepth=max_depth,
                featureSubsetStrategy="0.5",
                seed=seed,
            ),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted",
                labels=label_indexer.labels,
            ),
        ]
        # Copy to drop the training summary. With up to two classes it holds the session, which cannot be sent to tasks.
        return Pipeline(stages=stages).fit(training).copy()


def impute_classes(
    tracks: DataFrame, model: PipelineModel | None, *keep_columns: str
) -> DataFrame:
    """Return each measured track's ``labelled`` flag, ``predicted`` class and declared or imputed ``filled_group``."""
    features = _build_features()
    model_input = tracks.withColumns(features).select(
        *keep_columns,
        *features,
        is_labelled().alias("labelled"),
        F.col("vessel_group").alias("declared")
    )
    predictions = (
        model.transform(model_input)
        if model
        else model_input.withColumn("predicted", F.lit(None).cast("string"))
    )
    return predictions.selectExpr(
        *keep_columns,
        "labelled",
        "predicted",
        "if(labelled, declared, predicted) AS filled_group"
    )


def _build_features() -> dict[str, Column]:
    duration_s = F.col("end_time").cast("double") - F.col("start_time").cast("double")
    displacement = F.hypot(
        F.col("end_x") - F.col("start_x"), F.col("end_y") - F.col("start_y")
    )
    measurements = {
        "hull_length": F.col("length_m"),
        "hull_beam": F.col("beam_m"),
        "hull_draft": F.col("draft_m"),
        "slenderness": F.try_divide("length_m", "beam_m"),
        "duration": duration_s,
        "distance": F.col("planar_length"),
        "speed": F.try_divide("planar_length", duration_s),
        "straightness": F.try_divide(displacement, "planar_length"),
        "hour_of_day": F.pmod(
            clock.time_bucket_index("start_time", clock.SECONDS_PER_HOUR), F.lit(24)
        )
        + 1,
        "day_of_week": F.weekday(clock.utc_date("start_time")) + 1,
    }
    features = {
        name: F.when((value > 0) & (value < float("inf")), value).otherwise(
            _MISSING_VALUE
        )
        for name, value in measurements.items()
    }
    return {**features, "home_x": F.col("start_x"), "home_y": F.col("start_y")}
