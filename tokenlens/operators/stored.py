"""Bringing transfers tables in order: importing an all-text one, and correcting one from the chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlens.functions.exact import DIGITS_PATTERN, digits_or_null
from tokenlens.schemas import TRANSFER_COLUMNS

#: 'YYYY-MM-DDTHH:MM:SS.000Z'; whether there is such a time is checked when it is read.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.000Z(?![\s\S])"


def changed_names(differs: dict[str, Column]) -> Column:
    """The names whose condition holds, in order, joined by commas."""
    return F.concat_ws(",", *[F.when(c, name) for name, c in differs.items()])


def import_text_transfers(rows: DataFrame) -> DataFrame:
    """The typed transfers table from one whose columns are all text, with the columns it couldn't read.

    Numbers are read from the digits 0-9 alone and times from the form above. Any other text,
    a missing one, a time that doesn't exist or a number too large for its column gives null,
    never 0 or a part of the text. `unread` names these columns. Amounts stay digits of any length.
    """
    text = lambda c: F.col(c).cast("string")
    number = lambda c, kind: F.when(text(c).rlike(DIGITS_PATTERN), text(c).try_cast(kind))
    typed = rows.select(
        "tx_hash",
        number("block_number", "bigint").alias("block_number"),
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
        digits_or_null(text("amount")).alias("amount"),
        number("gas_price", "decimal(38,0)").alias("gas_price"),
        F.when(text("ts").rlike(TIME_PATTERN), text("ts").try_cast("timestamp")).alias("ts"),
    )
    unread = {c: F.col(c).isNull() for c in ("block_number", "amount", "gas_price", "ts")}
    return typed.withColumn("unread", changed_names(unread))


def repair_stored_transfers(stored: DataFrame, decoded: DataFrame, txns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every stored row with block, gas price, time and amount as the chain has them, and what `changed`.

    The chain's value counts where it has one; a gas price of zero is none. An amount stays when
    some transfer of the same transaction, sender and recipient has it; else the last such
    transfer's amount counts. Repairing the result again changes nothing.
    """
    known = txns.select("tx_hash", F.col("block_number").alias("chain_block"), F.when(F.col("gas_price") != 0, F.col("gas_price")).alias("chain_price"))
    rows = stored.select("*", F.lower("from_address").alias("sender"), F.lower("to_address").alias("recipient"))

    logs = decoded.select("tx_hash", F.col("from_address").alias("sender"), F.col("to_address").alias("recipient"), F.struct("block_number", "log_index", "amount").alias("log"))
    parties = ["tx_hash", "sender", "recipient"]
    own = rows.select(*parties, digits_or_null("amount").alias("number")).join(logs, parties)
    same = F.max((F.col("log.amount") == F.col("number")).cast("int"))
    amounts = own.groupBy("tx_hash").agg(F.when(F.coalesce(same, F.lit(0)) == 0, F.max("log")["amount"]).alias("chain_amount"))

    fixed = rows.join(known, "tx_hash", "left").join(amounts, "tx_hash", "left").withColumn("new_block", F.coalesce("chain_block", "block_number"))
    times = blocks.select(F.col("block_number").alias("new_block"), F.timestamp_seconds("block_time").alias("chain_time"))
    fixed = fixed.join(times, "new_block", "left")
    new = {
        "block_number": F.col("new_block"), "amount": F.coalesce("chain_amount", "amount"),
        "gas_price": F.coalesce("chain_price", "gas_price"), "ts": F.coalesce("chain_time", "ts"),
    }
    changed = changed_names({name: ~value.eqNullSafe(F.col(name)) for name, value in new.items()})
    return fixed.select(*[new.get(c, F.col(c)).alias(c) for c in TRANSFER_COLUMNS], changed.alias("changed"))


def change_counts(repaired: DataFrame) -> DataFrame:
    """(column, rows): how many rows changed in each column."""
    return repaired.select(F.explode(F.split("changed", ",")).alias("column")).where("column <> ''").groupBy("column").agg(F.count("*").alias("rows"))
