"""Ingest raw CSV lines into a typed table of position reports."""

from pyspark.sql import DataFrame

from wakemap.functions.clock import utc_date
from wakemap.sources.report_csv import FIELDS, parse_report_lines
from wakemap.sources.tables import cached, clustered, rebalance_scan, write_table


def ingest_reports(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to ``output_dir/reports`` by day and the rest to ``output_dir/quarantine``; return both."""
    with cached(parse_report_lines(rebalance_scan(lines))) as parsed:
        reports = (
            parsed.filter("status = 'ok'")
            .drop("raw_line")
            .withColumn("day", utc_date("reported_at"))
        )
        rejected = parsed.filter("status != 'ok'").drop(*FIELDS)
        return (
            write_table(
                clustered(reports, ["day"], "reported_at"),
                f"{output_dir}/reports",
                "day",
            ),
            write_table(
                clustered(rejected, ["file_name"], "line_id"),
                f"{output_dir}/quarantine",
            ),
        )
