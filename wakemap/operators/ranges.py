"""Explode integer ranges into rows."""

from pyspark.sql import DataFrame

CHUNK_SIZE = 4096


def explode_short_range(
    df: DataFrame, output_col: str, start: str, end: str, step: int = 1
) -> DataFrame:
    """Explode the inclusive range between two SQL expressions into rows; emit none if ``start`` exceeds ``end``."""
    sequence_sql = f"if({start} <= {end}, sequence({start}, {end}, {step}), NULL)"
    return df.selectExpr("*", f"explode({sequence_sql}) AS {output_col}")


def explode_range(df: DataFrame, output_col: str, start: str, end: str) -> DataFrame:
    """Explode an inclusive range of any length in chunks, so a map-wide line at zoom 14 never becomes one array."""
    chunks = explode_short_range(df, "chunk", start, end, CHUNK_SIZE)
    return explode_short_range(
        chunks, output_col, "chunk", f"least(chunk + {CHUNK_SIZE - 1}, {end})"
    ).drop("chunk")
