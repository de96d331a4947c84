"""Checks of the feed and of the stored table against the chain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlens.functions.exact import digits_or_null, utc_date, utc_date_of_epoch
from tokenlens.operators.logs import LOG_KEY, usable_logs, withdrawn_logs


def late_log_report(logs: DataFrame, blocks: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC day of block time: log rows, rows later than the threshold and the largest delay."""
    joined = logs.select("block_number", "ingested_at").join(
        blocks.select("block_number", "block_time"), "block_number"
    )
    delay = F.unix_seconds("ingested_at") - F.col("block_time")
    return joined.withColumn("_delay", delay).groupBy(utc_date_of_epoch("block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > late_seconds, 1)).alias("late_rows"),
        F.max("_delay").alias("max_delay"),
    )


def duplicate_log_report(logs: DataFrame) -> DataFrame:
    """Logs with more than one row: exact copies, withdrawal rows and conflicting versions."""
    full = F.struct(*[F.col(c) for c in logs.columns])
    # Whole rows are held and compared only of logs that repeat; the others are passed over unsorted.
    repeated = logs.groupBy(*[F.col(c).alias(f"_{c}") for c in LOG_KEY]).count().where("count > 1").hint("shuffle_hash")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LOG_KEY]
    return (
        logs.join(repeated, same, "left_semi")
        .groupBy(*LOG_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(full).alias("_distinct"),
            F.count(F.when(F.col("removed"), 1)).alias("removed_rows"),
            F.count_distinct(F.struct("address", "topics", "data")).alias("variants"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .where(F.col("copies") > 1)
        .select(
            *LOG_KEY,
            "copies",
            (F.col("copies") - F.col("_distinct")).alias("exact_copies"),
            "removed_rows",
            "variants",
            "first_seen",
            "last_seen",
        )
    )


def block_coverage_gaps(logs: DataFrame, txns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Block numbers referred to by logs or transactions but missing from the block table."""
    known = blocks.select("block_number")
    log_rows = logs.groupBy("block_number").agg(F.count(F.lit(1)).alias("log_rows"))
    tx_rows = txns.groupBy("block_number").agg(F.count(F.lit(1)).alias("txns"))
    transfer_logs = (
        usable_logs(logs).select("block_number", "tx_hash", "log_index").distinct()
        .groupBy("block_number").agg(F.count(F.lit(1)).alias("transfer_logs"))
    )
    missing = (
        log_rows.join(known, "block_number", "left_anti")
        .join(tx_rows.join(known, "block_number", "left_anti"), "block_number", "full_outer")
    )
    return missing.join(transfer_logs, "block_number", "left").select(
        "block_number",
        F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows"),
        F.coalesce("txns", F.lit(0)).cast("bigint").alias("txns"),
        F.coalesce("transfer_logs", F.lit(0)).cast("bigint").alias("transfer_logs"),
    )


def stale_stored_rows(stored: DataFrame, txns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Stored rows that disagree with the chain on block, time or gas price, one row per issue."""
    s = stored.select(
        "tx_hash", F.col("block_number").alias("s_block"), F.col("gas_price").alias("s_gas"), F.unix_seconds("ts").alias("s_time")
    )
    t = txns.select("tx_hash", F.col("block_number").alias("c_block"), F.col("gas_price").alias("c_gas"), F.lit(True).alias("_tx"))
    b = blocks.select(F.col("block_number").alias("s_block"), F.col("block_time").alias("c_time"), F.lit(True).alias("_blk"))
    j = s.join(t, "tx_hash", "left").join(b, "s_block", "left")

    def text(c: str) -> F.Column:
        return F.col(c).cast("string")

    def issue(name: str, when: F.Column, stored: F.Column | None, chain: F.Column | None) -> F.Column:
        none = F.lit(None).cast("string")
        return F.when(
            when,
            F.struct(
                F.lit(name).alias("issue"),
                (stored if stored is not None else none).alias("stored_value"),
                (chain if chain is not None else none).alias("chain_value"),
            ),
        )

    issues = F.array(
        issue("no_txn", F.col("_tx").isNull(), None, None),
        issue("block_differs", F.col("_tx") & (F.col("s_block") != F.col("c_block")), text("s_block"), text("c_block")),
        issue("gas_differs", F.col("_tx") & ~F.col("s_gas").eqNullSafe(F.col("c_gas")), text("s_gas"), text("c_gas")),
        issue("no_block", F.col("_blk").isNull(), None, None),
        issue("time_differs", F.col("_blk") & (F.col("s_time") != F.col("c_time")), text("s_time"), text("c_time")),
    )
    return (
        j.select("tx_hash", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
        .select("tx_hash", F.col("i.issue").alias("issue"), F.col("i.stored_value").alias("stored_value"), F.col("i.chain_value").alias("chain_value"))
    )


def reconcile_stored_transfers(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Each stored row against the decoded chain transfers of its hash: same, differs or missing."""
    s = stored.select(
        "tx_hash",
        F.col("amount").alias("stored_amount"),
        F.lower("from_address").alias("_sf"),
        F.lower("to_address").alias("_st"),
        digits_or_null("amount").alias("_sa"),
    )
    d = decoded.join(stored.select("tx_hash"), "tx_hash", "left_semi").select(
        "tx_hash", "block_number", "log_index", "from_address", "to_address", "amount"
    )
    j = s.join(d, "tx_hash", "left")
    parties = (F.col("from_address") == F.col("_sf")) & (F.col("to_address") == F.col("_st"))
    agg = j.groupBy("tx_hash", "stored_amount").agg(
        F.count("block_number").alias("_logs"),
        F.max(F.when(parties & (F.col("amount") == F.col("_sa")), 1)).alias("_same"),
        F.max(F.when(parties, F.struct("block_number", "log_index", "amount"))).alias("_last"),
    )
    status = F.when(F.col("_logs") == 0, "missing").when(F.col("_same") == 1, "same").otherwise("differs")
    return agg.select("tx_hash", status.alias("status"), "stored_amount", F.col("_last.amount").alias("chain_amount"))


def removed_log_cleanup(stored: DataFrame, logs: DataFrame) -> DataFrame:
    """Stored rows whose every Transfer-shaped log was later withdrawn."""
    per_tx = withdrawn_logs(logs).groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("logs"),
        F.min(F.col("withdrawn").cast("int")).alias("_all"),
        F.min("withdrawn_at").alias("withdrawn_at"),
    )
    return stored.select("tx_hash", "block_number").join(per_tx.where(F.col("_all") == 1), "tx_hash").select(
        "tx_hash", "block_number", "logs", "withdrawn_at"
    )


def stored_transfers_by_day(stored: DataFrame) -> DataFrame:
    """Health of the stored table per UTC day."""
    day = utc_date("ts")
    base = stored.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("gas_price").isNull(), 1)).alias("unpriced"),
        F.count(F.when(F.col("gas_price") == 0, 1)).alias("zero_priced"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    sides = stored.select(day.alias("day"), F.lower("from_address").alias("a")).unionByName(
        stored.select(day.alias("day"), F.lower("to_address").alias("a"))
    )
    accounts = sides.distinct().groupBy("day").agg(F.count("a").alias("accounts"))
    return base.join(accounts, "day").select("day", "rows", "unpriced", "zero_priced", "accounts", "first_block", "last_block")


def parse_amount_text(stored: DataFrame) -> DataFrame:
    """Validity, digit count and numeric value of each stored amount text."""
    canon = digits_or_null("amount")
    max_uint = str(2**256 - 1)
    fits = (F.length(canon) < len(max_uint)) | ((F.length(canon) == len(max_uint)) & (canon <= F.lit(max_uint)))
    return stored.select(
        "tx_hash",
        canon.isNotNull().alias("is_digits"),
        F.length(canon).cast("int").alias("digits"),
        canon.alias("canonical"),
        F.when(F.length(canon) <= 38, canon.cast("decimal(38,0)")).alias("amount_value"),
        F.coalesce(canon.isNotNull() & fits, F.lit(False)).alias("fits_uint256"),
    )


# Reference SQL (DuckDB) for the health checks.
LATE_LOG_REPORT_SQL = """
SELECT CAST(to_timestamp(b.block_time) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE CAST(floor(epoch(l.ingested_at)) AS BIGINT) - b.block_time > 3600) AS late_rows,
       max(CAST(floor(epoch(l.ingested_at)) AS BIGINT) - b.block_time) AS max_delay
FROM tx_logs l JOIN chain_blocks b USING (block_number) GROUP BY 1
"""

DUPLICATE_LOG_REPORT_SQL = """
SELECT tx_hash, block_number, log_index, count(*) AS copies,
       count(*) - count(DISTINCT (address, topics, data, tx_hash, block_number, log_index, removed, ingested_at)) AS exact_copies,
       count(*) FILTER (WHERE removed) AS removed_rows,
       count(DISTINCT (address, topics, data)) AS variants,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM tx_logs GROUP BY tx_hash, block_number, log_index HAVING count(*) > 1
"""

STORED_TRANSFERS_BY_DAY_SQL = """
WITH s AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM stored_transfers),
a AS (SELECT day, count(DISTINCT x) AS accounts FROM (
        SELECT day, lower(from_address) AS x FROM s UNION ALL SELECT day, lower(to_address) FROM s) GROUP BY day)
SELECT s.day, count(*) AS rows, count(*) FILTER (WHERE gas_price IS NULL) AS unpriced,
       count(*) FILTER (WHERE gas_price = 0) AS zero_priced, any_value(a.accounts) AS accounts,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM s JOIN a USING (day) GROUP BY s.day
"""
