"""Parse JSON run records into a typed catalogue."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakemap.functions.clock import parse_utc_timestamp
from wakemap.functions.columns import expand_struct_once
from wakemap.operators.regions import is_valid_request, with_tile_cover

DEFAULT_BATCH_SIZE = 20

_SETTINGS = ("zoom", "line_width", "category_column", "batch_size", "bbox")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_TYPES = {
    "int": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "string": "^STRING",
}


def catalogue(runs: DataFrame) -> DataFrame:
    """Parse each ``run_record``, returning ``run_id``, ``usable`` and, for resumable runs, the time, input and settings."""
    raw_fields = F.struct(
        _is_valid_json(F.col("run_record")).alias("well_formed"),
        *(_extract_variant(name).alias(name) for name in ("timestamp", "input_file")),
        *(
            _extract_variant("config", "visualization", name).alias(name)
            for name in _SETTINGS
        ),
    )
    parsed_df = runs.select("run_id", expand_struct_once(raw_fields))

    bbox = F.try_variant_get("bbox", "$", "array<variant>")
    bounds = {
        side: F.when(F.size(bbox) == 4, _cast_variant(F.get(bbox, index), "double"))
        for index, side in enumerate(("west", "south", "east", "north"))
    }
    timestamp = F.regexp_substr(
        _cast_variant(F.col("timestamp"), "string"), F.lit(r"\A[0-9]{8}_[0-9]{6}\z")
    )
    typed_columns = {
        "started_at": parse_utc_timestamp(
            F.regexp_replace(
                timestamp, "(....)(..)(..)_(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
            )
        ),
        "input_file": _cast_variant(F.col("input_file"), "string"),
        "zoom": _cast_variant(F.col("zoom"), "int"),
        "line_width": _cast_variant(F.col("line_width"), "double"),
        "category_column": _cast_variant(F.col("category_column"), "string"),
        "batch_size": F.coalesce(
            _cast_variant(F.col("batch_size"), "int"), F.lit(DEFAULT_BATCH_SIZE)
        ),
        **bounds,
    }
    typed_df = parsed_df.withColumns(typed_columns).withColumn(
        "usable", F.col("well_formed") & is_valid_request()
    )
    entry = F.struct(
        "usable",
        *(F.when(F.col("usable"), F.col(name)).alias(name) for name in typed_columns),
    )
    tile_cover_df = with_tile_cover(
        typed_df.select("run_id", expand_struct_once(entry))
    )
    return tile_cover_df.selectExpr(
        "run_id",
        "usable",
        *typed_columns,
        "if(usable, cover_tiles, NULL) AS cover_tiles",
    )


def _is_valid_json(record: Column) -> Column:
    """Check that a string contains exactly one JSON value.

    The parser ignores trailing content after the first value, so the string is parsed inside both an object and an
    array. No trailing content is valid in both.
    """
    wrapped_json = F.concat(F.lit('{"record":'), record, F.lit(',"reached_end":true}'))
    parsed = F.from_json(
        wrapped_json, "reached_end boolean, corrupt string", _STRICT_JSON_OPTIONS
    )
    num_values = F.json_array_length(F.concat(F.lit("["), record, F.lit("]")))
    return F.coalesce(
        parsed["reached_end"] & parsed["corrupt"].isNull() & (num_values == 1),
        F.lit(False),
    )


def _extract_variant(*keys: str) -> Column:
    """Extract a record field as a variant, preserving its JSON type so that "7" and 7.0 are not accepted as 7.

    Each field is parsed separately, so a value that a variant cannot represent becomes null without affecting others.
    """
    fields_ddl = f"{keys[-1]}: variant"
    for key in reversed(keys[:-1]):
        fields_ddl = f"{key}: struct<{fields_ddl}>"
    parsed = F.from_json(
        "run_record", f"struct<{fields_ddl}, corrupt: string>", _STRICT_JSON_OPTIONS
    )
    return F.when(parsed["corrupt"].isNull(), reduce(getitem, keys, parsed))


def _cast_variant(value: Column, data_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(_JSON_TYPES[data_type]),
        F.try_variant_get(value, "$", data_type),
    )
