"""The fill's steps: select one account's recent transfers, enrich them and upsert them.

Order matters and follows the fill exactly: account filter, block ranges and the
transaction threshold, then the per-transaction dedupe, then the lookups, then the
price filter. Moving a filter across the threshold would change which ranges are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenlens.functions.exact import utc_date
from tokenlens.operators.ordering import running_totals
from tokenlens.schemas import TRANSFER_COLUMNS

SPAN = 21  # blocks per range: each request asks for [to - 20, to]


def filter_by_account(transfers: DataFrame, account: str) -> DataFrame:
    """Decoded transfers the account sent or received; a self-transfer stays one row."""
    a = account.strip().lower()
    return transfers.where((F.col("from_address") == a) | (F.col("to_address") == a))


def head_block(blocks: DataFrame) -> DataFrame:
    """One row: the newest block number and its time as a timestamp."""
    top = blocks.agg(F.max(F.struct("block_number", "block_time")).alias("_b"))
    return top.select(
        F.col("_b.block_number").alias("head"), F.timestamp_seconds(F.col("_b.block_time")).alias("head_time")
    )


def with_head(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Attach the head block number to every row (a broadcast one-row join)."""
    head = blocks.agg(F.max("block_number").alias("head"))
    return df.crossJoin(F.broadcast(head))


def assign_block_ranges(df: DataFrame, blocks: DataFrame, span: int = SPAN) -> DataFrame:
    """Label rows with their range counted back from the head; rows above the head go.

    range_idx = (head - block_number) div span, range_to = head - span * range_idx and
    range_from = greatest(range_to - span + 1, 0), so block 0 is in the last range.
    """
    ranged = with_head(df, blocks).where(F.col("block_number") <= F.col("head"))
    idx = F.floor((F.col("head") - F.col("block_number")) / span).cast("bigint")
    ranged = ranged.withColumn("range_idx", idx)
    to = F.col("head") - F.lit(span) * F.col("range_idx")
    return ranged.withColumn("range_to", to).withColumn(
        "range_from", F.greatest(F.col("range_to") - (span - 1), F.lit(0)).cast("bigint")
    ).drop("head")


def range_cutoffs(ranged: DataFrame, min_transactions: int | DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per `keys` group: the first range whose running count of new hashes reaches N.

    Each hash counts once, at its smallest range. N is one number, or a table of
    `keys` and `min_transactions` (one threshold per group). Returns keys, cutoff,
    reached and selected (hashes up to the cutoff); a group that never reaches N keeps
    every range.
    """
    keys = list(keys)
    first_range = ranged.groupBy(*keys, "tx_hash").agg(F.min("range_idx").alias("range_idx"))
    per_range = first_range.groupBy(*keys, "range_idx").agg(F.count(F.lit(1)).alias("new_tx"))
    running = running_totals(
        per_range,
        [F.col("range_idx")],
        [F.floor(F.col("range_idx") / 4096)],
        {"running_tx": F.col("new_tx")},
        keys,
    )
    if isinstance(min_transactions, DataFrame):
        running = running.join(min_transactions.select(*keys, "min_transactions"), keys)
        n = F.col("min_transactions")
    else:
        n = F.lit(min_transactions)
    hit = F.col("running_tx") >= n
    return running.groupBy(*keys).agg(
        F.min(F.when(hit, F.col("range_idx"))).alias("_hit"),
        F.max("range_idx").alias("_last"),
        F.min(F.when(hit, F.col("running_tx"))).alias("_hit_count"),
        F.max("running_tx").alias("_all_count"),
    ).select(
        *keys,
        F.coalesce("_hit", "_last").alias("cutoff"),
        F.col("_hit").isNotNull().alias("reached"),
        F.coalesce("_hit_count", "_all_count").alias("selected"),
    )


def take_recent_ranges(ranged: DataFrame, min_transactions: int, keys: Sequence[str] = ()) -> DataFrame:
    """Candidate rows in whole ranges, newest first, until N distinct hashes are held."""
    keys = list(keys)
    cut = range_cutoffs(ranged, min_transactions, keys)
    cut = cut.select(*keys, "cutoff")
    joined = ranged.join(cut, keys) if keys else ranged.crossJoin(F.broadcast(cut))
    return joined.where(F.col("range_idx") <= F.col("cutoff")).drop("cutoff")


def dedupe_last(df: DataFrame, key: Sequence[str] = ("tx_hash",), order: Sequence[str] = ("block_number", "log_index")) -> DataFrame:
    """Keep the last row per key by `order` (largest first); amounts are not added up."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def attach_gas_price(df: DataFrame, txns: DataFrame) -> DataFrame:
    """Inner lookup by hash: unknown transactions drop; null or zero prices stay."""
    return df.join(txns.select("tx_hash", "gas_price"), "tx_hash").select(*df.columns, "gas_price")


def attach_block_time(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Inner lookup by block: adds the block time as `ts` and its UTC `day`."""
    times = blocks.select("block_number", F.timestamp_seconds("block_time").alias("ts"))
    return df.join(times, "block_number").select(*df.columns, "ts", utc_date("ts").alias("day"))


def enrich_transfers(df: DataFrame, txns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Gas price and block time for every transfer whose transaction and block are known."""
    cols = df.columns
    out = attach_block_time(attach_gas_price(df, txns), blocks)
    return out.select(*cols, "gas_price", "ts", "day")


def unmatched_transfers(df: DataFrame, txns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transfers whose transaction or block is unknown, one row per (tx_hash, reason)."""
    no_tx = df.join(txns.select("tx_hash"), "tx_hash", "left_anti").select(
        "tx_hash", "block_number", F.lit("no_transaction").alias("reason")
    )
    no_block = df.join(blocks.select("block_number"), "block_number", "left_anti").select(
        "tx_hash", "block_number", F.lit("no_block").alias("reason")
    )
    both = no_tx.unionByName(no_block)
    return dedupe_last(both, key=("tx_hash", "reason"), order=("block_number",))


def normalize_transfers(df: DataFrame, *extra: str) -> DataFrame:
    """The stored seven-column form: lower-case addresses, digit amount, UTC block time."""
    return df.select(
        F.col("tx_hash").cast("string"),
        F.col("block_number").cast("bigint"),
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
        F.regexp_replace(F.col("amount").cast("string"), "^0+(?=.)", "").alias("amount"),
        F.col("gas_price").cast("decimal(38,0)"),
        F.col("ts").cast("timestamp"),
        *extra,
    )


def upsert_transfers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace whole rows by tx_hash, add new ones and keep the rest.

    The anti join lets adaptive execution broadcast whichever side is small; the
    result has each hash once when `incoming` does.
    """
    kept = existing.join(incoming.select("tx_hash"), "tx_hash", "left_anti")
    return kept.select(*TRANSFER_COLUMNS).unionByName(incoming.select(*TRANSFER_COLUMNS))


def upsert_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replaced, added and kept row counts of an upsert."""
    flagged = existing.select("tx_hash", F.lit(True).alias("_old")).join(
        incoming.select("tx_hash", F.lit(True).alias("_new")), "tx_hash", "full_outer"
    )
    return flagged.agg(
        F.count(F.when(F.col("_old") & F.col("_new"), 1)).alias("replaced"),
        F.count(F.when(F.col("_old").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("_new").isNull(), 1)).alias("kept"),
    )


# Reference SQL (DuckDB) for the head block.
HEAD_BLOCK_SQL = """
SELECT block_number AS head, to_timestamp(block_time) AS head_time
FROM chain_blocks ORDER BY block_number DESC LIMIT 1
"""
