"""Parse position reports from raw CSV lines.

Spark's CSV reader is permissive with malformed quotes and numbers, so lines are validated against a strict
regex instead: each line is either fully parsed or rejected with a reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.functions.clock import parse_utc_timestamp
from wakemap.functions.columns import expand_struct_once

FIELDS = (
    "vessel_id",
    "reported_at",
    "lat",
    "lon",
    "speed_kn",
    "vessel_name",
    "vessel_group",
)

# Possessive quantifiers never backtrack, so matching takes linear time and very long names cannot overflow the stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"
_VESSEL_ID_PATTERN = r"\A[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

_STATUS_EXPR = f"""CASE
    WHEN is_blank THEN 'blank'
    WHEN cells IS NULL OR size(cells) != {len(FIELDS)} THEN 'bad_layout'
    WHEN is_header THEN 'header'
    WHEN vessel_id IS NULL OR reported_at IS NULL OR lat IS NULL OR lon IS NULL THEN 'bad_value'
    WHEN has_speed AND speed_kn IS NULL THEN 'bad_value'
    WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
    ELSE 'ok' END"""


def parse_report_lines(lines_df: DataFrame, column: str = "raw_line") -> DataFrame:
    """Add each line's ``status`` and typed ``FIELDS``, which are null if empty or if the status is not ``ok``.

    The status is the first match among ``blank``, ``bad_layout``, ``header``, ``bad_value``,
    ``out_of_range`` and ``ok``.
    """
    parsed_df = _with_raw_fields(lines_df, column).withColumns(
        {
            "is_header": F.col("vessel_id") == "vessel_id",
            "has_speed": F.isnotnull("speed_kn"),
            "vessel_id": _parse_number("vessel_id", _VESSEL_ID_PATTERN, "bigint"),
            "reported_at": parse_utc_timestamp(F.col("reported_at")),
            **{
                name: _parse_number(name, _DECIMAL_PATTERN, "double")
                for name in ("lat", "lon", "speed_kn")
            },
        }
    )
    validated_cols = (
        F.expr(f"if(status = 'ok', {name}, NULL) AS {name}") for name in FIELDS
    )
    return parsed_df.withColumn("status", F.expr(_STATUS_EXPR)).select(
        *lines_df.columns, "status", *validated_cols
    )


def _with_raw_fields(lines_df: DataFrame, column: str) -> DataFrame:
    """Add ``is_blank``, a ``cells`` array (null if the quoting is malformed) and one string column per field."""
    line = F.expr(
        rf"coalesce(if(endswith({column}, '\r'), left({column}, length({column}) - 1), {column}), '')"
    )
    quoted_cells = F.when(
        line.rlike(_LINE_PATTERN),
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
        ),
    )
    cells = F.when(line.contains('"'), quoted_cells).otherwise(F.split(line, ","))
    line_struct = F.struct((line == "").alias("is_blank"), cells.alias("cells"))
    raw_fields = {name: _unquote(f"get(cells, {i})") for i, name in enumerate(FIELDS)}
    return lines_df.select("*", expand_struct_once(line_struct)).withColumns(raw_fields)


def _unquote(cell: str) -> Column:
    unescaped = f"""replace(substring({cell}, 2, length({cell}) - 2), '""', '"')"""
    return F.expr(f"""nullif(if(startswith({cell}, '"'), {unescaped}, {cell}), '')""")


def _parse_number(column: str, pattern: str, data_type: str) -> Column:
    return F.when(F.col(column).rlike(pattern), F.col(column).try_cast(data_type))
