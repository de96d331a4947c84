"""Operators over raw event logs: scanning, quarantining and decoding Transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlens.functions import evm
from tokenlens.sources.sinks import checkpointed

LOG_KEY = ["tx_hash", "block_number", "log_index"]

#: Blocks per slice when a scan is narrowed to the slices that hold a match: about nine days of
#: 12-second blocks, so ten years of a chain have some 400.
SLICE_BLOCKS = 65536

DECODED_COLUMNS = ["tx_hash", "block_number", "log_index", "token", "from_address", "to_address", "amount"]


def address_bounds(address: str) -> tuple[str, str]:
    """Lexicographic bounds holding every letter-case variant of a 0x address.

    Upper-case hex letters sort before lower-case ones, so each variant lies between the
    all-upper and the all-lower spelling. The bounds are a superset filter that Parquet
    can use with its min/max statistics, unlike ``lower(address) = x``.
    """
    a = address.strip().lower()
    return "0x" + a[2:].upper(), "0x" + a[2:]


def token_filter(token: str, column: str = "address") -> Column:
    """Rows of one contract, ignoring case; the range half reaches the Parquet scan."""
    lo, hi = address_bounds(token)
    c = F.col(column)
    return c.between(lo, hi) & (F.lower(c) == F.lit(token.strip().lower()))


def scan_logs(logs: DataFrame, token: str, from_block: int, to_block: int) -> DataFrame:
    """Raw Transfer-event logs of one token in an inclusive block range, as a node returns them.

    Only `removed`, the contract, the event hash and the block are checked; malformed
    topics or data pass unchanged and repeated rows stay repeated.
    """
    return logs.where(
        F.col("block_number").between(from_block, to_block)
        & ~F.col("removed")
        & token_filter(token)
        & evm.is_transfer_topic()
    ).select("address", "topics", "data", "tx_hash", "block_number", "log_index", "ingested_at")


def quarantine_bad_logs(logs: DataFrame) -> DataFrame:
    """Transfer-like rows that cannot be decoded, one per input row, with the first failed check."""
    return (
        logs.where(evm.is_transfer_like())
        .withColumn("reason", evm.reject_reason())
        .where(F.col("reason").isNotNull())
        .select("tx_hash", "block_number", "log_index", "address", "reason")
    )


def usable_logs(logs: DataFrame) -> DataFrame:
    return logs.where(evm.is_usable_transfer())


def latest_version(logs: DataFrame, key: list[str] = LOG_KEY) -> DataFrame:
    """One row per log: the latest-ingested version, ties broken by content.

    A window with row_number = 1 is planned as a WindowGroupLimit, so most duplicates
    are dropped before the shuffle on the log key.
    """
    w = Window.partitionBy(*key).orderBy(
        F.col("ingested_at").desc(), F.col("address"), F.col("data"), F.col("topics")
    )
    return logs.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def decode_columns(with_ingested: bool = False) -> list[Column]:
    cols = [
        F.col("tx_hash"),
        F.col("block_number"),
        F.col("log_index"),
        F.lower(F.col("address")).alias("token"),
        evm.word_to_address(F.get(F.col("topics"), 1)).alias("from_address"),
        evm.word_to_address(F.get(F.col("topics"), 2)).alias("to_address"),
        evm.decode_amount("data").alias("amount"),
    ]
    if with_ingested:
        cols.append(F.col("ingested_at"))
    return cols


def decode_transfers(logs: DataFrame, with_ingested: bool = False) -> DataFrame:
    """Every usable ERC-20 Transfer log, one row per (tx_hash, block_number, log_index).

    token, sender and recipient are lower case; amount is the exact 256-bit value in
    decimal digits. Exact copies collapse; differing versions keep the latest ingested.
    """
    return latest_version(usable_logs(logs)).select(*decode_columns(with_ingested))


def with_keys_of(logs: DataFrame, found: DataFrame) -> DataFrame:
    """Every row of `logs`, usable or not, that shares its log key with a row of `found`.

    The slices of blocks that hold a key become filters on the scan, so Parquet skips the rest.
    """
    keys = checkpointed(found.select(*LOG_KEY).where(F.col("block_number").isNotNull()).distinct())
    slice_ = F.floor(F.col("block_number") / SLICE_BLOCKS).cast("int")
    low, high, slices = keys.agg(F.min("block_number"), F.max("block_number"), F.collect_set(slice_)).first()
    stretches: list[list[int]] = []
    for k in sorted(slices):
        if stretches and stretches[-1][1] == k - 1:
            stretches[-1][1] = k
        else:
            stretches.append([k, k])
    near = F.lit(False)
    for first, last in stretches:
        start, stop = max(low, first * SLICE_BLOCKS), min(high, (last + 1) * SLICE_BLOCKS - 1)
        near = near | F.col("block_number").between(start, stop)
    return logs.where(near).join(keys, LOG_KEY, "left_semi")


def withdrawn_logs(logs: DataFrame) -> DataFrame:
    """Per Transfer log: whether any of its rows is a withdrawal, and when the first came.

    Logs whose sender or recipient can't be read count, too, as a node withdraws them all the same.
    """
    return (
        logs.where(evm.is_transfer_event())
        .groupBy(*LOG_KEY)
        .agg(
            F.max(F.col("removed").cast("int")).cast("boolean").alias("withdrawn"),
            F.min(F.when(F.col("removed"), F.col("ingested_at"))).alias("withdrawn_at"),
        )
    )


def decoded_for(logs: DataFrame, token: str | None = None, account: str | None = None) -> DataFrame:
    """decode_transfers restricted to one token and/or account, without deduping every log.

    The keys of logs that match on some usable row are found with a plain filter; only
    rows with those keys are deduped and decoded, then filtered again on the decoded
    values. The result equals filtering the full decode_transfers output.
    """
    usable = usable_logs(logs if token is None else logs.where(token_filter(token)))
    decoded = usable.select(*LOG_KEY, *decode_columns()[3:6])
    cond = F.lit(True)
    if token is not None:
        cond = cond & (F.col("token") == token.strip().lower())
    if account is not None:
        a = account.strip().lower()
        cond = cond & ((F.col("from_address") == a) | (F.col("to_address") == a))
    return decode_transfers(with_keys_of(logs, decoded.where(cond))).where(cond)


# Reference SQL (DuckDB) for the decoded transfers without the amount: usable Transfer
# logs, one row per log key keeping the latest-ingested version. Used as a CTE prefix.
DECODED_PARTIES_SQL = """
WITH usable AS (
  SELECT * FROM tx_logs
  WHERE NOT removed AND len(topics) = 3
    AND list_bool_and(list_transform(topics, lambda t: coalesce(regexp_full_match(t, '0x[0-9a-fA-F]{64}'), false)))
    AND lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
    AND coalesce(regexp_full_match(data, '0x[0-9a-fA-F]{64}'), false)
), decoded AS (
  SELECT tx_hash, block_number, log_index, lower(address) AS token,
         '0x' || lower(substr(topics[2], 27, 40)) AS from_address,
         '0x' || lower(substr(topics[3], 27, 40)) AS to_address,
         ltrim(lower(substr(data, 3, 64)), '0') = '' AS zero_amount
  FROM usable
  QUALIFY row_number() OVER (PARTITION BY tx_hash, block_number, log_index
                             ORDER BY ingested_at DESC, address, data) = 1
)
"""

QUARANTINE_BAD_LOGS_SQL = """
SELECT tx_hash, block_number, log_index, address,
  CASE WHEN removed THEN 'removed'
       WHEN coalesce(len(topics), 0) = 0 THEN 'no_topics'
       WHEN len(topics) <> 3 THEN 'topic_count'
       WHEN NOT list_bool_and(list_transform(topics, lambda t: coalesce(regexp_full_match(t, '0x[0-9a-fA-F]{64}'), false))) THEN 'bad_topic'
       WHEN data IS NULL THEN 'no_data'
       WHEN NOT regexp_full_match(data, '0x[0-9a-fA-F]{64}') THEN 'bad_data' END AS reason
FROM tx_logs
WHERE (coalesce(lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef', false)
       OR coalesce(len(topics), 0) = 0)
  AND reason IS NOT NULL
"""
