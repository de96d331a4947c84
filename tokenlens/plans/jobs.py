"""Jobs over a folder of chain tables: each takes (spark, tables_dir) and returns a DataFrame.

These are the library's command-line-sized units. Settings a user would pass (account,
token, threshold) default to the first usable row of the folder's `fill_requests`
table, so every job runs on the tables as given. Jobs that write (fills, exports,
cleanups) put their output in a fresh directory under the session's work folder and
return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlens.operators import (
    activity, ingest, logs as logops, ordering, quality, reorgs, report, requests, stats, stored, tracing,
)
from tokenlens.plans import export
from tokenlens.plans.fill import FillSettings, fill
from tokenlens.sources.sinks import checkpointed, new_location, work_dir, write_json, write_version
from tokenlens.sources.tables import ChainTables, read_table, read_transfers
from tokenlens.schemas import TRANSFERS
from tokenlens.streaming import jobs as streams, live
from tokenlens.streaming.core import stream_root


def default_settings(t: ChainTables) -> FillSettings:
    """The first usable fill request (smallest request_id): the account, token and N to follow."""
    row = (
        requests.usable_requests(t.fill_requests).orderBy("request_id").select("account", "token", "min_transactions").first()
    )
    if row is None:
        raise ValueError("fill_requests holds no usable request")
    return FillSettings.checked(row["account"], row["token"], row["min_transactions"])


def _decoded(t: ChainTables) -> DataFrame:
    return logops.decode_transfers(t.logs)


# Sources, scans and decoding


def load_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_transfers(spark, ChainTables(spark, tables_dir).path("stored_transfers"), missing_ok=True)


def head_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.head_block(ChainTables(spark, tables_dir).blocks)


def scan_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default token's raw Transfer logs over every block from 0 to the head."""
    t = ChainTables(spark, tables_dir)
    s = default_settings(t)
    head = t.blocks.agg(F.max("block_number")).first()[0]
    return logops.scan_logs(t.logs, s.token, 0, head)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default token's scans of every 21-block range below the head, concatenated."""
    t = ChainTables(spark, tables_dir)
    s = default_settings(t)
    raw = t.logs.where(~F.col("removed") & logops.token_filter(s.token) & logops.evm.is_transfer_topic())
    ranged = ingest.assign_block_ranges(raw, t.blocks)
    return ranged.select("range_idx", "address", "topics", "data", "tx_hash", "block_number", "log_index", "ingested_at")


def quarantine_bad_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    path = write_version(logops.quarantine_bad_logs(t.logs), new_location(spark, "quarantine"))
    return spark.read.parquet(path)


def decode_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(ChainTables(spark, tables_dir))


def filter_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return logops.decoded_for(t.logs, account=default_settings(t).account)


def assign_block_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    decoded = logops.decoded_for(t.logs, token=default_settings(t).token)
    return ingest.assign_block_ranges(decoded, t.blocks).select(
        "tx_hash", "block_number", "log_index", "range_idx", "range_from", "range_to"
    )


def take_recent_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    s = default_settings(t)
    from tokenlens.plans.fill import account_candidates

    ranged = account_candidates(t.logs, t.blocks, s.token, s.account)
    taken = ingest.take_recent_ranges(ranged, s.min_transactions)
    return taken.groupBy("tx_hash").agg(F.min("range_idx").alias("range_idx"))


def threshold_by_ranges(spark: SparkSession, tables_dir: str, settings: FillSettings | None = None) -> DataFrame:
    """The fill's selection made round by round, reading no block range that it doesn't need."""
    from tokenlens.plans.maintenance import threshold_by_ranges as by_ranges

    t = ChainTables(spark, tables_dir)
    return by_ranges(t.logs, t.blocks, settings or default_settings(t))


def dedupe_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    s = default_settings(t)
    return ingest.dedupe_last(logops.decoded_for(t.logs, token=s.token, account=s.account))


def count_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.count_transactions(_decoded(ChainTables(spark, tables_dir)))


def unmatched_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    out = ingest.unmatched_transfers(_decoded(t), t.txns, t.blocks)
    return spark.read.parquet(write_version(out, new_location(spark, "unmatched")))


def attach_gas_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return ingest.attach_gas_price(_decoded(t), t.txns)


def attach_block_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return ingest.attach_block_time(_decoded(t), t.blocks)


def enrich_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return ingest.enrich_transfers(_decoded(t), t.txns, t.blocks)


def drop_unpriced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.drop_unpriced(enrich_transfers(spark, tables_dir))


def _normalized_all(t: ChainTables) -> DataFrame:
    enriched = ingest.enrich_transfers(_decoded(t), t.txns, t.blocks)
    return ingest.normalize_transfers(ingest.dedupe_last(stats.drop_unpriced(enriched)))


def normalize_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalized_all(ChainTables(spark, tables_dir))


def upsert_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every token's normalized chain transfers into the stored table (new location).

    The numbers of replaced, added and kept rows are written beside it.
    """
    t = ChainTables(spark, tables_dir)
    incoming = checkpointed(_normalized_all(t))
    merged = ingest.upsert_transfers(t.stored, incoming)
    write_version(ingest.upsert_counts(t.stored, incoming), new_location(spark, "upsert_counts"))
    return read_table(spark, write_version(merged, new_location(spark, "transfers")), TRANSFERS)


# The fill


def _filled(spark: SparkSession, tables_dir: str, settings: FillSettings | None, first: bool = False) -> str:
    """Run the fill, write the merged table and the unmatched report, and return the table's path.

    The `first` fill starts from an empty table.
    """
    t = ChainTables(spark, tables_dir)
    work_dir(spark)
    existing = spark.createDataFrame([], TRANSFERS) if first else t.stored
    result = fill(t.logs, t.txns, t.blocks, existing, settings or default_settings(t), materialize=True)
    write_version(result.unmatched, new_location(spark, "unmatched"))
    return write_version(result.merged, new_location(spark, "transfers"))


def ingest_transfers(spark: SparkSession, tables_dir: str, settings: FillSettings | None = None) -> DataFrame:
    """The fill for the given account, token and threshold, or for the default request."""
    return read_table(spark, _filled(spark, tables_dir, settings), TRANSFERS)


def first_fill(spark: SparkSession, tables_dir: str, settings: FillSettings | None = None) -> DataFrame:
    """Create the transfers table with the fill's rows alone, where none is stored yet."""
    return read_table(spark, _filled(spark, tables_dir, settings, first=True), TRANSFERS)


def fill_then_export_jsonl(spark: SparkSession, tables_dir: str, settings: FillSettings | None = None) -> DataFrame:
    """Run the fill, then write the gas report of the table it wrote as JSON Lines."""
    return _exported(spark, _filled(spark, tables_dir, settings))


def ingest_all_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    rejected = requests.validate_fill_requests(t.fill_requests).where(~F.col("usable"))
    write_version(rejected, new_location(spark, "rejected_requests"))
    merged, counts = requests.ingest_all_requests(t.logs, t.txns, t.blocks, t.stored, t.fill_requests)
    write_version(counts, new_location(spark, "request_counts"))
    return read_table(spark, write_version(merged, new_location(spark, "transfers")), TRANSFERS)


def refresh_transfers_incremental(
    spark: SparkSession, tables_dir: str, settings: FillSettings | None = None, watermark: datetime | None = None
) -> DataFrame:
    """Refill one account and token for logs ingested after the last run's watermark.

    Without a watermark all logs are new. The new one is written beside the table.
    """
    from tokenlens.plans.maintenance import refresh_incremental

    t = ChainTables(spark, tables_dir)
    merged, mark = refresh_incremental(
        t.logs, t.txns, t.blocks, t.stored, settings or default_settings(t), watermark
    )
    path = write_version(merged, new_location(spark, "transfers"))
    write_version(spark.createDataFrame([(mark,)], "watermark timestamp"), new_location(spark, "watermarks"))
    return read_table(spark, path, TRANSFERS)


def reorg_resync_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tokenlens.plans.maintenance import reorg_resync

    t = ChainTables(spark, tables_dir)
    merged, removed = reorg_resync(t.logs, t.txns, t.blocks, t.stored, default_settings(t))
    write_version(removed, new_location(spark, "withdrawn"))
    return read_table(spark, write_version(merged, new_location(spark, "transfers")), TRANSFERS)


def removed_log_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    removed = quality.removed_log_cleanup(t.stored, t.logs)
    write_version(t.stored.join(removed.select("tx_hash"), "tx_hash", "left_anti"), new_location(spark, "transfers"))
    return removed


def import_text_table(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Import an all-text transfers table; the rows with unreadable values are also written on their own."""
    typed = spark.read.parquet(write_version(stored.import_text_transfers(rows), new_location(spark, "transfers")))
    write_version(typed.where("unread <> ''"), new_location(spark, "unread_values"))
    return typed


def repair_stored_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table corrected from the chain, at a new location; changes per column are written beside it."""
    t = ChainTables(spark, tables_dir)
    fixed = stored.repair_stored_transfers(t.stored, _decoded(t), t.txns, t.blocks)
    fixed = spark.read.parquet(write_version(fixed, new_location(spark, "transfers")))
    write_version(stored.change_counts(fixed), new_location(spark, "repairs"))
    return fixed


def running_sum_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tokenlens.plans.maintenance import running_sum_arrival as arrival

    t = ChainTables(spark, tables_dir)
    s = default_settings(t)
    return arrival(t.logs, t.txns, t.blocks, s.token, s.account)


# The export and statistics over the stored table


def priced_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.priced_transfers(ChainTables(spark, tables_dir).stored)


def sum_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.sum_by_date(ChainTables(spark, tables_dir).stored).orderBy(F.desc("day"))


def report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.report_counts(ChainTables(spark, tables_dir).stored)


def gas_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.gas_stats(ChainTables(spark, tables_dir).stored)


def list_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.list_events(ChainTables(spark, tables_dir).stored)


def global_row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.numbered_transfers(ChainTables(spark, tables_dir).stored)


def export_report_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _exported(spark, ChainTables(spark, tables_dir).path("stored_transfers"))


def _exported(spark: SparkSession, table_path: str) -> DataFrame:
    """Write the report of one transfers table and read its events back."""
    events_path, _ = export.export_jsonl(spark, table_path, new_location(spark, "report"))
    return spark.read.schema(
        "pos bigint, txHash string, blockNumber string, `from` string, `to` string, amount string, "
        "gasPrice string, timeStamp string, stat_pos bigint, slidingAvg decimal(38,0), "
        "cumulativeSum decimal(38,0), dayTotal decimal(38,0)"
    ).json(events_path)


def moving_avg_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    priced = stats.priced_transfers(ChainTables(spark, tables_dir).stored).select("tx_hash", "ts", "gas_price")
    return ordering.moving_avg_time(priced, "gas_price", F.unix_seconds("ts"))


def exact_median_gas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.exact_median(ChainTables(spark, tables_dir).stored, "gas_price", name="median_gas")


def median_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = stats.exact_median(ChainTables(spark, tables_dir).staff_pay, "salary", result_type="decimal(14,6)", name="median_salary")
    return out.select("median_salary")


def with_total_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tokenlens.operators.stats import with_total_count as rank_with_total

    return rank_with_total(ChainTables(spark, tables_dir).staff_pay)


def scalar_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tokenlens.operators.report import scalar_functions as conversions

    return conversions(ChainTables(spark, tables_dir).stored)


def parse_amount_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.parse_amount_text(ChainTables(spark, tables_dir).stored)


def stored_transfers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stored_transfers_by_day(ChainTables(spark, tables_dir).stored)


# Chain-wide analytics


def daily_gas_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return activity.daily_gas_by_token(_decoded(t), t.txns, t.blocks)


def account_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return activity.account_first_last_seen(_decoded(t), t.blocks)


def account_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.account_activity_counts(_decoded(ChainTables(spark, tables_dir)))


def token_holder_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's exact balance; the check of each token's total is written beside it."""
    limbs = checkpointed(activity.holder_limbs(_decoded(ChainTables(spark, tables_dir))))
    write_version(activity.holder_totals(limbs), new_location(spark, "holder_totals"))
    return activity.token_holder_balances(limbs)


def counterparty_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.counterparty_pairs(_decoded(ChainTables(spark, tables_dir)))


def top_accounts_by_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_accounts_by_transfers(_decoded(ChainTables(spark, tables_dir)))


def token_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return activity.token_summary(_decoded(t), t.blocks)


def account_daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return activity.account_daily_flows(_decoded(t), t.blocks)


def mint_burn_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return activity.mint_burn_by_day(_decoded(t), t.blocks)


def token_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return activity.token_daily_volume(_decoded(t), t.blocks)


def median_gas_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return activity.median_gas_by_token(_decoded(t), t.txns)


def gas_price_percentiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.gas_price_percentiles_by_hour(ChainTables(spark, tables_dir).stored)


def daily_median_gas(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return activity.daily_median_gas(t.txns, t.blocks)


def transfers_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return activity.transfers_by_range(logops.decoded_for(t.logs, token=default_settings(t).token), t.blocks)


def recent_transfers_all_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return activity.recent_transfers_all_accounts(_decoded(t), t.blocks, default_settings(t).min_transactions)


def gas_stats_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return activity.gas_stats_per_account(t.logs, t.txns, t.blocks)


def moving_avg_time_per_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return activity.moving_avg_time_per_token(_decoded(t), t.txns, t.blocks)


def trace_funds(spark: SparkSession, tables_dir: str, settings: FillSettings | None = None) -> DataFrame:
    """The accounts that the given or default account's tokens may have reached, and how first."""
    t = ChainTables(spark, tables_dir)
    s = settings or default_settings(t)
    return tracing.trace_funds(logops.decoded_for(t.logs, token=s.token), s.account)


# Reorganisations and the live feed


def orphaned_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reorgs.orphaned_blocks(ChainTables(spark, tables_dir).seen_blocks)


def reorged_block_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reorgs.reorged_block_report(ChainTables(spark, tables_dir).live_logs)


def confirmed_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live feed's standing transfers with 12 blocks built on theirs."""
    t = ChainTables(spark, tables_dir)
    standing = reorgs.standing_transfers(reorgs.newest_state(t.live_logs))
    return reorgs.confirmed_transfers(standing, t.live_logs, t.seen_blocks)


# Feed and table health


def late_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return quality.late_log_report(t.logs, t.blocks)


def duplicate_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_log_report(ChainTables(spark, tables_dir).logs)


def block_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return quality.block_coverage_gaps(t.logs, t.txns, t.blocks)


def stale_stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return quality.stale_stored_rows(t.stored, t.txns, t.blocks)


def reconcile_stored_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return quality.reconcile_stored_transfers(t.stored, _decoded(t))


# Fill requests


def validate_fill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    checked = requests.validate_fill_requests(t.fill_requests)
    write_version(checked.where(~F.col("usable")), new_location(spark, "rejected_requests"))
    return checked


def request_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return requests.request_coverage(t.logs, t.blocks, t.fill_requests)


# Streams: each consumes its table as a stream into a fresh folder and returns the
# final result once everything available has been applied, in micro-batches of a bounded size.


def stream_ingest_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    table = streams.stream_ingest_transfers(
        spark, t.path("tx_logs"), t.txns, t.blocks, t.stored, default_settings(t), stream_root(spark, "ingest"), files_per_batch=None
    )
    return table.read()


def stream_gas_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return streams.stream_gas_stats(
        spark, t.path("tx_logs"), t.txns, t.blocks, t.stored, default_settings(t), stream_root(spark, "gas_stats"), files_per_batch=None
    )


def stream_live_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.stream_live_transfers(spark, ChainTables(spark, tables_dir).path("live_logs"), stream_root(spark, "live"), files_per_batch=None)


def stream_fill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return streams.stream_fill_requests(
        spark, t.path("fill_requests"), t.logs, t.txns, t.blocks, t.stored, stream_root(spark, "requests")
    )


def stream_daily_gas_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return streams.stream_daily_gas_sum(spark, t.path("tx_logs"), t.txns, t.blocks, stream_root(spark, "daily"), files_per_batch=None).read()


def stream_moving_avg_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return streams.stream_moving_avg_time(
        spark, t.path("tx_logs"), t.txns, t.blocks, default_settings(t).token, stream_root(spark, "avg_time"), files_per_batch=None
    ).read()


def stream_dedupe_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return streams.stream_dedupe_logs(spark, t.path("tx_logs"), stream_root(spark, "dedupe"), files_per_batch=None)


def stream_account_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return streams.stream_account_filter(spark, t.path("tx_logs"), default_settings(t).account, stream_root(spark, "account"), files_per_batch=None)


def stream_quarantine_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ChainTables(spark, tables_dir)
    return streams.stream_quarantine_logs(spark, t.path("tx_logs"), stream_root(spark, "quarantine"), files_per_batch=None)


# Approximate statistics and models


def approx_median_gas(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tokenlens.operators.approx import approx_median_gas as approx_median

    return approx_median(ChainTables(spark, tables_dir).txns)


def approx_daily_gas_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tokenlens.operators.approx import approx_daily_gas_quantiles as quantiles

    t = ChainTables(spark, tables_dir)
    return quantiles(t.txns, t.blocks)


def approx_distinct_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tokenlens.operators.approx import approx_distinct_senders as distinct_senders

    return distinct_senders(_decoded(ChainTables(spark, tables_dir)))


def sampled_gas_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tokenlens.operators.approx import sampled_gas_average as sampled

    t = ChainTables(spark, tables_dir)
    return sampled(t.txns, t.blocks)


def approx_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tokenlens.operators.approx import approx_top_tokens as top_tokens

    t = ChainTables(spark, tables_dir)
    return top_tokens(_decoded(t), t.blocks)


def gas_price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tokenlens.operators.models import gas_price_forecast as forecast

    t = ChainTables(spark, tables_dir)
    return forecast(t.txns, t.blocks, model_path=new_location(spark, "models/median_forecast"))


def gas_price_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tokenlens.operators.models import gas_price_anomaly as anomaly

    t = ChainTables(spark, tables_dir)
    return anomaly(t.txns, t.blocks)
