"""Fill settings as users typed them: cleaning, checking and running many at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenlens.functions.evm import is_address, normalize_address
from tokenlens.operators import ingest
from tokenlens.operators.logs import decode_transfers, usable_logs, with_keys_of
from tokenlens.operators.stats import drop_unpriced
from tokenlens.sources.sinks import checkpointed

REQUEST_KEY = ["request_id"]


def validate_fill_requests(requests: DataFrame) -> DataFrame:
    """Trimmed, lower-cased settings with the first reason each is refused, and duplicates."""
    acct, tok = normalize_address(F.col("account")), normalize_address(F.col("token"))
    n = F.col("min_transactions")
    reason = (
        F.when(~is_address(acct), "bad_account")
        .when(~is_address(tok), "bad_token")
        .when(n.isNull(), "no_threshold")
        .when(n <= 0, "bad_threshold")
    )
    checked = requests.select(
        "request_id", acct.alias("account"), tok.alias("token"), n.alias("min_transactions"), reason.alias("reason")
    ).withColumn("usable", F.col("reason").isNull())
    w = Window.partitionBy("usable", "account", "token", "min_transactions")
    first = F.min("request_id").over(w)
    return checked.select(
        "request_id",
        "account",
        "token",
        "min_transactions",
        "usable",
        "reason",
        F.when(F.col("usable") & (first < F.col("request_id")), first).alias("duplicate_of"),
    )


def usable_requests(requests: DataFrame) -> DataFrame:
    return validate_fill_requests(requests).where("usable").select("request_id", "account", "token", "min_transactions")


def request_candidates(logs: DataFrame, blocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Each usable request's decoded transfers (its token, its account on either side), ranged.

    Requests are a small settings table; the decoded transfers join it on token and on
    either party, and a self-transfer stays one row per request.
    """
    tokens = requests.select(F.col("token").alias("_t")).distinct()
    touched = usable_logs(logs).join(tokens, F.lower(F.col("address")) == F.col("_t"), "left_semi")
    decoded = decode_transfers(with_keys_of(logs, touched))
    r = requests.select("request_id", "token", "account")
    by_from = decoded.join(r, (decoded.token == r.token) & (decoded.from_address == r.account)).select(decoded["*"], "request_id")
    by_to = decoded.join(r, (decoded.token == r.token) & (decoded.to_address == r.account)).select(decoded["*"], "request_id")
    both = by_from.unionByName(by_to).dropDuplicates(["request_id", "tx_hash", "block_number", "log_index"])
    return ingest.assign_block_ranges(both, blocks)


def request_coverage(logs: DataFrame, blocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Per usable request: ranges taken, transactions selected, whether N was reached."""
    usable = usable_requests(requests)
    ranged = request_candidates(logs, blocks, usable)
    cut = ingest.range_cutoffs(ranged, usable, REQUEST_KEY)
    head = blocks.agg(F.max("block_number").alias("head"))
    out = usable.select("request_id").join(cut, "request_id", "left").crossJoin(F.broadcast(head))
    oldest = F.greatest(F.col("head") - F.lit(ingest.SPAN) * F.col("cutoff") - (ingest.SPAN - 1), F.lit(0))
    return out.select(
        "request_id",
        F.coalesce("reached", F.lit(False)).alias("reached"),
        F.coalesce(F.col("cutoff") + 1, F.lit(0)).cast("bigint").alias("ranges_taken"),
        F.coalesce("selected", F.lit(0)).cast("bigint").alias("selected"),
        F.when(F.col("cutoff").isNotNull(), oldest).cast("bigint").alias("oldest_block"),
    )


def requests_incoming(
    logs: DataFrame, txns: DataFrame, blocks: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Every usable request's incoming rows, tagged with its request_id, and a count per request.

    The counts are the transactions selected by the threshold and the rows to store.
    """
    usable = usable_requests(requests)
    # The threshold and the selection both read the candidates: decode the logs once.
    ranged = checkpointed(request_candidates(logs, blocks, usable))
    cut = checkpointed(ingest.range_cutoffs(ranged, usable, REQUEST_KEY).select("request_id", "cutoff", "selected"))
    selected = ranged.join(cut.drop("selected"), "request_id").where(F.col("range_idx") <= F.col("cutoff"))
    last = ingest.dedupe_last(selected, key=("request_id", "tx_hash"))
    enriched = ingest.enrich_transfers(last, txns, blocks)
    priced = drop_unpriced(enriched)
    incoming = checkpointed(ingest.normalize_transfers(priced, "request_id"))
    stored = incoming.groupBy("request_id").agg(F.count(F.lit(1)).alias("stored"))
    counts = usable.select("request_id").join(cut.drop("cutoff"), "request_id", "left").join(stored, "request_id", "left")
    return incoming, counts.fillna(0)


def ingest_all_requests(
    logs: DataFrame, txns: DataFrame, blocks: DataFrame, stored: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The merged table after all usable requests, and each request's counts.

    For a hash chosen by several requests, the largest request_id wins.
    """
    tagged, counts = requests_incoming(logs, txns, blocks, requests)
    winners = ingest.dedupe_last(tagged, key=("tx_hash",), order=("request_id",)).drop("request_id")
    return ingest.upsert_transfers(stored, winners), counts


# Reference SQL (DuckDB) for the request check.
VALIDATE_FILL_REQUESTS_SQL = """
WITH c AS (
  SELECT request_id, lower(trim(account)) AS account, lower(trim(token)) AS token, min_transactions,
    CASE WHEN NOT coalesce(regexp_full_match(lower(trim(account)), '0x[0-9a-f]{40}'), false) THEN 'bad_account'
         WHEN NOT coalesce(regexp_full_match(lower(trim(token)), '0x[0-9a-f]{40}'), false) THEN 'bad_token'
         WHEN min_transactions IS NULL THEN 'no_threshold'
         WHEN min_transactions <= 0 THEN 'bad_threshold' END AS reason
  FROM fill_requests
)
SELECT request_id, account, token, min_transactions, reason IS NULL AS usable, reason,
       CASE WHEN reason IS NULL AND min(request_id) OVER w < request_id THEN min(request_id) OVER w END AS duplicate_of
FROM c WINDOW w AS (PARTITION BY reason IS NULL, account, token, min_transactions)
"""
