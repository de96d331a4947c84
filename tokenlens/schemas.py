"""Declared schemas of the chain tables and of the tables this library writes.

Every read goes through one of these, so a file is never typed by inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

GAS = T.DecimalType(38, 0)

TX_LOGS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("data", T.StringType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("log_index", T.IntegerType()),
        T.StructField("removed", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CHAIN_TXNS = T.StructType(
    [
        T.StructField("tx_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("tx_index", T.IntegerType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("gas_price", GAS),
    ]
)

CHAIN_BLOCKS = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_time", T.LongType()),
    ]
)

# The stored transfers table: one row per transaction hash.
TRANSFERS = T.StructType(
    [
        T.StructField("tx_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("gas_price", GAS),
        T.StructField("ts", T.TimestampType()),
    ]
)

STAFF_PAY = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("salary", T.DecimalType(10, 2)),
    ]
)

FILL_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("min_transactions", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SEEN_BLOCKS = T.StructType(
    [
        T.StructField("block_hash", T.StringType()),
        T.StructField("parent_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_time", T.LongType()),
        T.StructField("seen_at", T.TimestampType()),
    ]
)

LIVE_LOGS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("data", T.StringType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("log_index", T.IntegerType()),
        T.StructField("removed", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TABLES = {
    "tx_logs": TX_LOGS,
    "chain_txns": CHAIN_TXNS,
    "chain_blocks": CHAIN_BLOCKS,
    "stored_transfers": TRANSFERS,
    "staff_pay": STAFF_PAY,
    "fill_requests": FILL_REQUESTS,
    "seen_blocks": SEEN_BLOCKS,
    "live_logs": LIVE_LOGS,
}

TRANSFER_COLUMNS = [f.name for f in TRANSFERS.fields]

# One event of the exported report: every field is text.
EVENT = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("txHash", "blockNumber", "from", "to", "amount", "gasPrice", "timeStamp")
    ]
)
