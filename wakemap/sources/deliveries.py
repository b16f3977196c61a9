"""Split an archived table back into its deliveries, for backfills and trial runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.operators.joins import lookup_join
from wakemap.operators.numbering import numbered
from wakemap.sources import files
from wakemap.sources.tables import read_paths, write_table


def split_by_name(
    df: DataFrame, column: str, folder: str, num_deliveries: int | None = None
) -> list[str]:
    """Write one subfolder per value of ``column`` in code-point order, or group them into ``num_deliveries``."""
    names, num_names = numbered(df.select(column).distinct(), "delivery", column)
    delivery_lookup = names.withColumn(
        "delivery",
        F.expr(
            f"(delivery - 1) * {num_deliveries or num_names} div {max(num_names, 1)}"
        ),
    )
    return _write(lookup_join(df, delivery_lookup, [column]), df, folder)


def split_by_arrival(
    df: DataFrame, column: str, folder: str, num_deliveries: int
) -> list[str]:
    """Write subfolders of roughly equal size, range-partitioned by a timestamp or numeric column."""
    arrival = F.col(column).cast("double")
    probabilities = [delivery / num_deliveries for delivery in range(1, num_deliveries)]
    boundaries = df.select(arrival.alias(column)).approxQuantile(
        column, probabilities, 0.01
    )
    delivery_index = sum(
        (F.when(arrival > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )
    return _write(df.withColumn("delivery", delivery_index), df, folder)


def _write(assigned_df: DataFrame, source_df: DataFrame, folder: str) -> list[str]:
    write_table(
        assigned_df.withColumn("delivery", F.format_string("%08d", "delivery")),
        folder,
        "delivery",
    )
    if not files.list_names(source_df.sparkSession, folder):
        write_table(
            read_paths(source_df.sparkSession, source_df.schema, []),
            f"{folder}/delivery={0:08}",
        )
    return [
        f"{folder}/{name}" for name in files.list_names(source_df.sparkSession, folder)
    ]
