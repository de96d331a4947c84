"""The gas report's statistics stored day by day, so that a late row recomputes one day only.

A day's rows have positions, sums and averages within the day. What the newer days add to them is
known from one total per day, and only the first rows of a day have averages that reach into a
newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlens.functions.exact import utc_date
from tokenlens.operators.ordering import moving_avg_rows, newest_first_levels, newest_first_order, running_totals
from tokenlens.operators.stats import priced_transfers

#: Rows per moving average.
ROWS = 7


def stats_within_days(transfers: DataFrame) -> DataFrame:
    """Per priced transfer: its UTC day and its position, running sum and average within that day."""
    priced = priced_transfers(transfers).select("tx_hash", "ts", F.col("gas_price").cast("decimal(38,0)"), utc_date("ts").alias("day"))
    return moving_avg_rows(priced, "gas_price", newest_first_order(), newest_first_levels()[1:], ROWS, keys=["day"])


def stats_across_days(days: DataFrame) -> DataFrame:
    """The report's statistics over all days, from those within each; equals computing them anew."""
    totals = days.groupBy("day").agg(F.count(F.lit(1)).alias("day_rows"), F.sum("gas_price").cast("decimal(38,0)").alias("day_total"))
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    running = running_totals(totals, [F.desc("day")], [-F.floor(number / 366)], {"rows_so_far": F.col("day_rows"), "sum_so_far": F.col("day_total")})
    newer = running.select("day", "day_rows", "day_total", (F.col("rows_so_far") - F.col("day_rows")).alias("newer_rows"), (F.col("sum_so_far") - F.col("day_total")).alias("newer_sum"))
    # One row per calendar day.
    rows = days.join(F.broadcast(newer), "day")

    # The first rows of a day continue after the last rows of the newer ones.
    edge = rows.where((F.col("pos") < ROWS) | (F.col("pos") > F.col("day_rows") - (ROWS - 1)))
    edge = moving_avg_rows(edge.select("tx_hash", "ts", "gas_price"), "gas_price", newest_first_order(), newest_first_levels(), ROWS)
    edge = edge.select("tx_hash", F.col("moving_avg").alias("edge_avg"), F.col("window_size").alias("edge_size"))
    first = F.col("pos") < ROWS
    return rows.join(edge, "tx_hash", "left").select(
        "tx_hash", "ts", (F.col("pos") + F.col("newer_rows")).alias("pos"), "day", "gas_price",
        F.when(first, F.col("edge_avg")).otherwise(F.col("moving_avg")).alias("moving_avg"),
        F.when(first, F.col("edge_size")).otherwise(F.col("window_size")).alias("window_size"),
        (F.col("running_sum") + F.col("newer_sum")).cast("decimal(38,0)").alias("running_sum"), "day_total",
    )
