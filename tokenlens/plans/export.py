"""The export job: the transfers table as a JSON gas report.

The report is written as JSON Lines, one line per event with its statistics and one per
day, without any step that gathers the table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlens.operators.report import event_report_rows
from tokenlens.operators.stats import sum_by_date
from tokenlens.sources.sinks import write_json
from tokenlens.sources.tables import read_transfers


def export_jsonl(spark: SparkSession, table_path: str, out_path: str) -> tuple[str, str]:
    """Write events with statistics and the daily sums as JSON Lines under `out_path`.

    Both sections are computed from one read of the table, so they describe the same
    version.
    """
    transfers = read_transfers(spark, table_path, missing_ok=False)
    events_path, days_path = f"{out_path}/events", f"{out_path}/days"
    write_json(event_report_rows(transfers), events_path)
    days = sum_by_date(transfers).select(F.col("day_text").alias("date"), F.col("sum_text").alias("sum"))
    write_json(days, days_path)
    return events_path, days_path
