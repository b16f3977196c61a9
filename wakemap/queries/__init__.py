"""Predefined jobs and reports over a folder of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Any output is written to a new folder under ``spark.checkpoint.dir``. Each module has a companion ``*_sql``
module with equivalent DuckDB queries, which the tests use as reference results.
"""

TOPICS = (
    "preprocessing",
    "geometry",
    "rendering",
    "levels",
    "publishing",
    "runs",
    "density",
    "feed",
    "live",
    "learning",
)
