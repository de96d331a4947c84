"""Per-token, per-account and per-day aggregates over decoded transfers.

All of these are grouped aggregates with map-side partial aggregation, so a token or
account holding a large share of the rows is combined before the shuffle. Exact
256-bit sums use the limb representation of `tokenlens.functions.bignum`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlens.functions import evm
from tokenlens.functions import bignum
from tokenlens.functions.evm import ZERO_ADDRESS
from tokenlens.functions.exact import round_half_up_ratio, utc_date_of_epoch
from tokenlens.operators.ingest import (
    assign_block_ranges,
    dedupe_last,
    range_cutoffs,
)
from tokenlens.operators.ordering import (
    moving_avg_rows,
    moving_avg_time,
    newest_first_levels,
    newest_first_order,
    running_totals,
)
from tokenlens.operators.logs import DECODED_PARTIES_SQL, decode_columns, decode_transfers, usable_logs
from tokenlens.operators.stats import exact_median
from tokenlens.sources.sinks import checkpointed


def with_block_day(decoded: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transfers whose block is known, with the UTC `day` of the block time."""
    times = blocks.select("block_number", "block_time")
    return decoded.join(times, "block_number").withColumn("day", utc_date_of_epoch("block_time"))


def account_first_last_seen(decoded: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per token and account, the first and last block of its transfers and their times.

    A time is null when the block table lacks exactly that block.
    """
    seen = account_sides(decoded).groupBy("token", "account").agg(
        F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block")
    )
    for end in ("first", "last"):
        time = blocks.select(F.col("block_number").alias(f"{end}_block"), F.timestamp_seconds("block_time").alias(f"{end}_seen"))
        seen = seen.join(time, f"{end}_block", "left")
    return seen.select("token", "account", "first_block", "last_block", "first_seen", "last_seen")


def account_sides(decoded: DataFrame) -> DataFrame:
    """Each transfer once per side: (account, sent, received); a self-transfer gives two rows."""
    base = [c for c in decoded.columns if c not in ("from_address", "to_address")]
    sent = decoded.select(*base, F.col("from_address").alias("account"), F.lit(1).alias("sent"), F.lit(0).alias("received"))
    recv = decoded.select(*base, F.col("to_address").alias("account"), F.lit(0).alias("sent"), F.lit(1).alias("received"))
    return sent.unionByName(recv)


def count_transactions(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("token").agg(
        F.count(F.lit(1)).alias("transfer_logs"), F.count_distinct("tx_hash").alias("transactions")
    )


def daily_gas_by_token(decoded: DataFrame, txns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per token and UTC day: logs, transactions, priced ones and their gas sum, each once."""
    per_tx = (
        with_block_day(decoded, blocks)
        .groupBy("token", "day", "tx_hash")
        .agg(F.count(F.lit(1)).alias("logs"))
        .join(txns.select("tx_hash", "gas_price"), "tx_hash", "left")
    )
    return per_tx.groupBy("token", "day").agg(
        F.sum("logs").cast("bigint").alias("transfers"),
        F.count(F.lit(1)).alias("transactions"),
        F.count("gas_price").alias("priced_transactions"),
        F.coalesce(F.sum("gas_price"), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("gas_sum"),
    )


def account_activity_counts(decoded: DataFrame) -> DataFrame:
    return account_sides(decoded).groupBy("token", "account").agg(
        F.sum("sent").cast("bigint").alias("sent"),
        F.sum("received").cast("bigint").alias("received"),
        F.count_distinct("tx_hash").alias("transactions"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def counterparty_pairs(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("token", "from_address", "to_address").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("tx_hash").alias("transactions"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def top_accounts_by_transfers(decoded: DataFrame, k: int = 10) -> DataFrame:
    """Per token, the k accounts in the most distinct transactions (ties by account).

    The rank filter is planned as a WindowGroupLimit, which keeps only k rows per token
    in each partition before the shuffle.
    """
    per_account = (
        account_sides(decoded)
        .select("token", "account", "tx_hash")
        .distinct()
        .groupBy("token", "account")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    w = Window.partitionBy("token").orderBy(F.col("transactions").desc(), F.col("account"))
    return (
        per_account.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("token", "rank", "account", "transactions")
    )


def token_summary(decoded: DataFrame, blocks: DataFrame) -> DataFrame:
    times = blocks.select("block_number", "block_time")
    base = decoded.join(times, "block_number", "left").groupBy("token").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("tx_hash").alias("transactions"),
        F.count(F.when(F.col("amount") == "0", 1)).alias("zero_amount"),
        utc_date_of_epoch(F.min("block_time")).alias("first_day"),
        utc_date_of_epoch(F.max("block_time")).alias("last_day"),
    )
    accounts = (
        account_sides(decoded).select("token", "account").distinct().groupBy("token").agg(F.count(F.lit(1)).alias("accounts"))
    )
    return base.join(accounts, "token").select(
        "token", "transfers", "transactions", "accounts", "zero_amount", "first_day", "last_day"
    )


def account_daily_flows(decoded: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per token, account and day: counts and exact amounts in and out, and the net."""
    sides = account_sides(with_block_day(decoded, blocks))
    amount = F.col("amount")
    agg = sides.groupBy("token", "account", "day").agg(
        F.sum("sent").cast("bigint").alias("out_count"),
        F.sum("received").cast("bigint").alias("in_count"),
        *bignum.limb_sums(amount, "_o", F.col("sent") == 1),
        *bignum.limb_sums(amount, "_i", F.col("received") == 1),
    )
    out_l, in_l = bignum.limb_columns("_o"), bignum.limb_columns("_i")
    return agg.select(
        "token",
        "account",
        "day",
        "out_count",
        "in_count",
        bignum.limbs_to_text(out_l).alias("out_amount"),
        bignum.limbs_to_text(in_l).alias("in_amount"),
        bignum.limbs_to_text([(i - o).cast("decimal(38,0)") for i, o in zip(in_l, out_l)]).alias("net_in"),
    )


def holder_limbs(decoded: DataFrame) -> DataFrame:
    """Per token and account, the exact sums received (_i0 ...) and sent (_o0 ...) as limbs."""
    amount = F.col("amount")
    return account_sides(decoded).groupBy("token", "account").agg(
        *bignum.limb_sums(amount, "_i", F.col("received") == 1), *bignum.limb_sums(amount, "_o", F.col("sent") == 1)
    )


def _net_limbs() -> list[Column]:
    limbs = zip(bignum.limb_columns("_i"), bignum.limb_columns("_o"))
    return [(i - o).cast("decimal(38,0)") for i, o in limbs]


def token_holder_balances(limbs: DataFrame) -> DataFrame:
    """What each account received, sent and holds of each token, from `holder_limbs`.

    A balance is negative where the logs don't reach back to the token's creation.
    """
    return limbs.select(
        "token",
        "account",
        bignum.limbs_to_text(bignum.limb_columns("_i")).alias("received"),
        bignum.limbs_to_text(bignum.limb_columns("_o")).alias("sent"),
        bignum.limbs_to_text(_net_limbs()).alias("balance"),
    )


def holder_totals(limbs: DataFrame) -> DataFrame:
    """Per token, what all accounts hold, what was minted less what was burned, and whether they agree."""
    zero = F.col("account") == ZERO_ADDRESS
    nothing = F.lit(0).cast("decimal(38,0)")
    sums = []
    for k, net in enumerate(_net_limbs()):
        sums.append(F.sum(F.when(~zero, net).otherwise(nothing)).alias(f"_h{k}"))
        sums.append(F.sum(F.when(zero, -net).otherwise(nothing)).cast("decimal(38,0)").alias(f"_m{k}"))
    held, issued = (bignum.limbs_to_text(bignum.limb_columns(p)) for p in ("_h", "_m"))
    totals = limbs.groupBy("token").agg(*sums).select("token", held.alias("held"), issued.alias("issued"))
    return totals.withColumn("agrees", F.col("held") == F.col("issued"))


def mint_burn_by_day(decoded: DataFrame, blocks: DataFrame) -> DataFrame:
    minted = F.col("from_address") == ZERO_ADDRESS
    burned = F.col("to_address") == ZERO_ADDRESS
    agg = (
        with_block_day(decoded, blocks)
        .where(minted | burned)
        .groupBy("token", "day")
        .agg(
            F.count(F.when(minted, 1)).alias("mints"),
            F.count(F.when(burned, 1)).alias("burns"),
            *bignum.limb_sums(F.col("amount"), "_m", minted),
            *bignum.limb_sums(F.col("amount"), "_b", burned),
        )
    )
    return agg.select(
        "token",
        "day",
        "mints",
        "burns",
        bignum.limbs_to_text(bignum.limb_columns("_m")).alias("minted"),
        bignum.limbs_to_text(bignum.limb_columns("_b")).alias("burned"),
    )


def token_daily_volume(decoded: DataFrame, blocks: DataFrame) -> DataFrame:
    agg = with_block_day(decoded, blocks).groupBy("token", "day").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count(F.when(F.col("amount") == "0", 1)).alias("zero_transfers"),
        *bignum.limb_sums(F.col("amount"), "_v"),
        bignum.max_amount(F.col("amount")).alias("max_amount"),
    )
    return agg.select(
        "token",
        "day",
        "transfers",
        "zero_transfers",
        bignum.limbs_to_text(bignum.limb_columns("_v")).alias("volume"),
        "max_amount",
    )


def median_gas_by_token(decoded: DataFrame, txns: DataFrame) -> DataFrame:
    pairs = decoded.select("token", "tx_hash").distinct().join(
        txns.where(F.col("gas_price").isNotNull()).select("tx_hash", "gas_price"), "tx_hash"
    )
    return exact_median(pairs, "gas_price", keys=["token"], name="median_gas", materialize=True)


def daily_median_gas(txns: DataFrame, blocks: DataFrame) -> DataFrame:
    # The joined (day, price) rows feed every pass of the median and the bounds: compute them once.
    priced = checkpointed(with_block_day(txns.where(F.col("gas_price").isNotNull()), blocks).select("day", "gas_price"))
    med = exact_median(priced, "gas_price", keys=["day"], name="median_gas", few_groups=True)
    bounds = priced.groupBy("day").agg(F.min("gas_price").alias("min_gas"), F.max("gas_price").alias("max_gas"))
    return med.join(bounds, "day").select("day", "n", "median_gas", "min_gas", "max_gas")


def transfers_by_range(decoded_token: DataFrame, blocks: DataFrame) -> DataFrame:
    """One token's transfers per 21-block range back from the head, with new and running hashes."""
    ranged = assign_block_ranges(decoded_token, blocks)
    per_range = ranged.groupBy("range_idx", "range_from", "range_to").agg(
        F.count(F.lit(1)).alias("transfers"), F.count_distinct("tx_hash").alias("transactions")
    )
    first = ranged.groupBy("tx_hash").agg(F.min("range_idx").alias("range_idx"))
    new = first.groupBy("range_idx").agg(F.count(F.lit(1)).alias("new_transactions"))
    out = per_range.join(new, "range_idx", "left").withColumn(
        "new_transactions", F.coalesce("new_transactions", F.lit(0)).cast("bigint")
    )
    return running_totals(
        out,
        [F.col("range_idx")],
        [F.floor(F.col("range_idx") / 4096)],
        {"running_transactions": F.col("new_transactions")},
    ).select(
        "range_idx", "range_from", "range_to", "transfers", "transactions", "new_transactions", "running_transactions"
    )


def recent_transfers_all_accounts(decoded: DataFrame, blocks: DataFrame, min_transactions: int) -> DataFrame:
    """The fill's range selection for every (token, account) at once, with one threshold."""
    # Nearly all that moves is these three texts.
    digits = {"token": 40, "account": 40, "tx_hash": 64}
    sides = account_sides(decoded).select(*[evm.pack_hex(F.col(c), n).alias(c) for c, n in digits.items()], "block_number")
    ranged = assign_block_ranges(sides, blocks)
    keys = ["token", "account"]
    first = ranged.groupBy(*keys, "tx_hash").agg(F.min("range_idx").alias("range_idx"))
    # Most pairs never reach the threshold and keep all ranges; only the others need running counts.
    busy = first.groupBy(*keys).agg(F.count("range_idx").alias("n")).where(F.col("n") >= min_transactions).select(*keys)
    cut = range_cutoffs(first.join(busy, keys, "left_semi"), min_transactions, keys).select(*keys, "cutoff", "reached")
    return first.join(cut, keys, "left").where(F.col("cutoff").isNull() | (F.col("range_idx") <= F.col("cutoff"))).select(
        *[evm.unpack_hex(F.col(c), n).alias(c) for c, n in digits.items()], "range_idx",
        F.coalesce("reached", F.lit(False)).alias("reached"),
    )


#: The texts that make up most of what moves, with the hex digits that they hold.
DIGITS = {"token": 40, "account": 40, "tx_hash": 64}


def account_bucket() -> Column:
    """The bucket of a packed token and account."""
    return F.pmod(F.xxhash64("token", "account"), F.lit(1 << 16))


def crowded_buckets(logs: DataFrame, most: int) -> list[int]:
    """The buckets of tokens and accounts with more than `most` log sides; only counts move."""
    token, *sides = (evm.pack_hex(c, 40) for c in decode_columns()[3:6])
    sides = usable_logs(logs).select(token.alias("token"), F.explode(F.array(*sides)).alias("account"))
    counts = sides.groupBy(account_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    return [r.bucket for r in counts.where(F.col("n") > most).collect()]


def gas_stats_per_account(logs: DataFrame, txns: DataFrame, blocks: DataFrame, most: int = 1 << 20) -> DataFrame:
    """The export's position, 7-row average and running sum for every (token, account).

    The logs move three times: by block, which also brings the versions of a log together, by
    transaction, and by account. Accounts that may have more than `most` transactions of a token
    go through the ordered scan instead, so that no task sorts all of theirs.
    """
    keys = ["token", "account"]
    pack = lambda c, name: evm.pack_hex(F.col(c), DIGITS[name])
    accounts = F.array_distinct(F.array(pack("from_address", "account"), pack("to_address", "account")))
    decoded = decode_transfers(logs.repartition("block_number"))
    timed = decoded.join(blocks.select("block_number", "block_time"), "block_number", "left").select(
        pack("tx_hash", "tx_hash").alias("tx_hash"), pack("token", "token").alias("token"), accounts.alias("accounts"), "block_number", "block_time"
    )
    # An account's last log of a transaction counts, so its time is that of the highest block.
    last = (
        timed.repartition("tx_hash")
        .select("token", F.explode("accounts").alias("account"), "tx_hash", "block_number", "block_time")
        .groupBy(*keys, "tx_hash")
        .agg(F.max_by("block_time", "block_number").alias("block_time"))
        .where("block_time is not null")
    )
    prices = txns.where("gas_price <> 0").select(pack("tx_hash", "tx_hash").alias("tx_hash"), "gas_price")
    priced = last.join(prices, "tx_hash").select(*keys, "tx_hash", F.timestamp_seconds("block_time").alias("ts"), "gas_price")

    text = [evm.unpack_hex(F.col(c), n).alias(c) for c, n in DIGITS.items()]
    columns = [*keys, "tx_hash", "ts", "pos", "gas_price", "moving_avg", "running_sum"]
    crowded = crowded_buckets(logs, most)
    if not crowded:
        return _account_windows(priced).select(*columns)
    priced = checkpointed(priced)
    many = priced.where(account_bucket().isin(crowded)).select(*text, "ts", "gas_price")
    many = moving_avg_rows(many, "gas_price", newest_first_order(), newest_first_levels(), keys=keys)
    return _account_windows(priced.where(~account_bucket().isin(crowded))).select(*columns).union(many.select(*columns))


def _account_windows(priced: DataFrame, rows: int = 7) -> DataFrame:
    """The same columns as `moving_avg_rows`, with one task for each packed token and account."""
    # Hashes are ordered as text, which is longer, so they are unpacked where they are sorted.
    placed = priced.repartition("token", "account").withColumn("tx_hash", evm.unpack_hex(F.col("tx_hash"), DIGITS["tx_hash"]))
    order = Window.partitionBy("token", "account").orderBy(*newest_first_order())
    so_far, latest = (order.rowsBetween(first, 0) for first in (Window.unboundedPreceding, 1 - rows))
    price = F.col("gas_price").cast("decimal(38,0)")
    stats = placed.select(
        "*", F.row_number().over(order).cast("long").alias("pos"), F.sum(price).over(so_far).alias("running_sum"),
        F.sum(price).over(latest).alias("_sum"), F.count("ts").over(latest).alias("_n"),
    )
    keys = [evm.unpack_hex(F.col(c), DIGITS[c]).alias(c) for c in ("token", "account")]
    average = round_half_up_ratio(F.col("_sum"), F.col("_n")).alias("moving_avg")
    return stats.select(*keys, "tx_hash", "ts", "pos", "gas_price", average, "running_sum")


def moving_avg_time_per_token(decoded: DataFrame, txns: DataFrame, blocks: DataFrame, width: int = 604800) -> DataFrame:
    """Per token, each priced transaction's mean gas price over the trailing window.

    A transaction's time is that of the newest known block among its logs of the token.
    """
    pairs = (
        decoded.join(blocks.select("block_number", "block_time"), "block_number")
        .groupBy("token", "tx_hash")
        .agg(F.max_by("block_time", "block_number").alias("block_time"))
        .join(txns.where(F.col("gas_price").isNotNull()).select("tx_hash", "gas_price"), "tx_hash")
        .select("token", "tx_hash", F.timestamp_seconds("block_time").alias("ts"), "gas_price", "block_time")
    )
    # The time-window scan reads its input in several passes; compute the joined rows once.
    pairs = checkpointed(pairs)
    out = moving_avg_time(pairs, "gas_price", F.col("block_time"), width, keys=["token"])
    return out.select("token", "tx_hash", "ts", "gas_price", "window_rows", "avg_gas")



# Reference SQL (DuckDB) over the decoded transfers (prefix DECODED_PARTIES_SQL).
COUNT_TRANSACTIONS_SQL = DECODED_PARTIES_SQL + """
SELECT token, count(*) AS transfer_logs, count(DISTINCT tx_hash) AS transactions FROM decoded GROUP BY token
"""

_SIDES = """, sides AS (
  SELECT token, tx_hash, block_number, from_address AS account, 1 AS sent, 0 AS received FROM decoded
  UNION ALL
  SELECT token, tx_hash, block_number, to_address AS account, 0 AS sent, 1 AS received FROM decoded
)
"""

ACCOUNT_ACTIVITY_COUNTS_SQL = DECODED_PARTIES_SQL + _SIDES + """
SELECT token, account, CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(received) AS BIGINT) AS received,
       count(DISTINCT tx_hash) AS transactions, min(block_number) AS first_block, max(block_number) AS last_block
FROM sides GROUP BY token, account
"""

COUNTERPARTY_PAIRS_SQL = DECODED_PARTIES_SQL + """
SELECT token, from_address, to_address, count(*) AS transfers, count(DISTINCT tx_hash) AS transactions,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM decoded GROUP BY token, from_address, to_address
"""

TOP_ACCOUNTS_BY_TRANSFERS_SQL = DECODED_PARTIES_SQL + _SIDES + """
, per AS (SELECT token, account, count(DISTINCT tx_hash) AS transactions FROM sides GROUP BY token, account)
SELECT token, CAST(rank AS INTEGER) AS rank, account, transactions FROM (
  SELECT *, row_number() OVER (PARTITION BY token ORDER BY transactions DESC, account) AS rank FROM per
) WHERE rank <= 10
"""

DAILY_GAS_BY_TOKEN_SQL = DECODED_PARTIES_SQL + """
, per_tx AS (
  SELECT d.token, CAST(to_timestamp(b.block_time) AT TIME ZONE 'UTC' AS DATE) AS day, d.tx_hash, count(*) AS logs
  FROM decoded d JOIN chain_blocks b USING (block_number) GROUP BY 1, 2, 3
)
SELECT p.token, p.day, CAST(sum(p.logs) AS BIGINT) AS transfers, count(*) AS transactions,
       count(t.gas_price) AS priced_transactions, CAST(coalesce(sum(t.gas_price), 0) AS DECIMAL(38,0)) AS gas_sum
FROM per_tx p LEFT JOIN chain_txns t USING (tx_hash) GROUP BY p.token, p.day
"""

DAILY_MEDIAN_GAS_SQL = """
WITH v AS (
  SELECT CAST(to_timestamp(b.block_time) AT TIME ZONE 'UTC' AS DATE) AS day, CAST(t.gas_price AS HUGEINT) AS g,
         t.gas_price
  FROM chain_txns t JOIN chain_blocks b USING (block_number) WHERE t.gas_price IS NOT NULL
), r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY g) AS rk, count(*) OVER (PARTITION BY day) AS n FROM v)
SELECT day, n,
       CAST(CAST(sum(g) FILTER (WHERE rk IN ((n + 1) // 2, (n + 2) // 2)) AS DECIMAL(38,1))
            * CASE WHEN n % 2 = 0 THEN 0.5 ELSE 1.0 END AS DECIMAL(38,1)) AS median_gas,
       min(gas_price) AS min_gas, max(gas_price) AS max_gas
FROM r GROUP BY day, n
"""

MEDIAN_GAS_BY_TOKEN_SQL = DECODED_PARTIES_SQL + """
, v AS (SELECT DISTINCT d.token, d.tx_hash, CAST(t.gas_price AS HUGEINT) AS g
        FROM decoded d JOIN chain_txns t USING (tx_hash) WHERE t.gas_price IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY token ORDER BY g) AS rk, count(*) OVER (PARTITION BY token) AS n FROM v)
SELECT token, n,
       CAST(CAST(sum(g) FILTER (WHERE rk IN ((n + 1) // 2, (n + 2) // 2)) AS DECIMAL(38,1))
            * CASE WHEN n % 2 = 0 THEN 0.5 ELSE 1.0 END AS DECIMAL(38,1)) AS median_gas
FROM r GROUP BY token, n
"""

GAS_STATS_PER_ACCOUNT_SQL = DECODED_PARTIES_SQL + """
, sides AS (
  SELECT token, from_address AS account, tx_hash, block_number, log_index FROM decoded
  UNION ALL
  SELECT token, to_address AS account, tx_hash, block_number, log_index FROM decoded
), last AS (
  SELECT * FROM sides
  QUALIFY row_number() OVER (PARTITION BY token, account, tx_hash ORDER BY block_number DESC, log_index DESC) = 1
), p AS (
  SELECT l.token, l.account, l.tx_hash, to_timestamp(b.block_time) AS ts, CAST(t.gas_price AS HUGEINT) AS g
  FROM last l JOIN chain_txns t ON t.tx_hash = l.tx_hash JOIN chain_blocks b ON b.block_number = l.block_number
  WHERE t.gas_price IS NOT NULL AND t.gas_price <> 0
), w AS (
  SELECT *, row_number() OVER (PARTITION BY token, account ORDER BY ts DESC, tx_hash) AS pos FROM p
), x AS (
  SELECT *, sum(g) OVER (PARTITION BY token, account ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
         count(*) OVER (PARTITION BY token, account ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
         sum(g) OVER (PARTITION BY token, account ORDER BY pos ROWS UNBOUNDED PRECEDING) AS rs
  FROM w
)
SELECT token, account, tx_hash, ts, pos, CAST(g AS DECIMAL(38,0)) AS gas_price,
       CAST((2 * s7 + n7) // (2 * n7) AS DECIMAL(38,0)) AS moving_avg, CAST(rs AS DECIMAL(38,0)) AS running_sum
FROM x
"""

MOVING_AVG_TIME_PER_TOKEN_SQL = DECODED_PARTIES_SQL + """
, pairs AS (
  SELECT d.token, d.tx_hash, arg_max(b.block_time, d.block_number) AS bt
  FROM decoded d JOIN chain_blocks b ON b.block_number = d.block_number
  GROUP BY d.token, d.tx_hash
), p AS (
  SELECT pr.token, pr.tx_hash, pr.bt, to_timestamp(pr.bt) AS ts, CAST(t.gas_price AS DECIMAL(38,0)) AS gas_price,
         CAST(t.gas_price AS HUGEINT) AS g
  FROM pairs pr JOIN chain_txns t ON t.tx_hash = pr.tx_hash WHERE t.gas_price IS NOT NULL
), w AS (
  SELECT *, sum(g) OVER (PARTITION BY token ORDER BY bt RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW) AS s,
         count(*) OVER (PARTITION BY token ORDER BY bt RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW) AS n
  FROM p
), c AS (SELECT *, (200 * s + n) // (2 * n) AS cents FROM w)
SELECT token, tx_hash, ts, gas_price, n AS window_rows,
       CAST(CAST(cents // 100 AS VARCHAR) || '.' || lpad(CAST(cents % 100 AS VARCHAR), 2, '0') AS DECIMAL(38,2)) AS avg_gas
FROM c
"""
