"""Physical plans: no Python in the hot path, filters at the scan, no single-task windows."""

import os
from tokenlens.operators import logs as logops
from tokenlens.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_core_jobs(spark, sf001):
    for name in ["gas_stats", "decode_transfers", "ingest_transfers", "token_daily_volume", "daily_median_gas"]:
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


def test_scan_pushes_block_and_address_filters(spark, sf001):
    t = jobs.ChainTables(spark, sf001)
    df = logops.scan_logs(t.logs, "0x" + "ab" * 20, 21900000, 21900500)
    # The scan's metadata text is cut short by default; show the whole filter list.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan(df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters" in text and "block_number" in text.split("PushedFilters")[1].split("]")[0]
    assert "GreaterThanOrEqual(address" in text


def test_duplicate_report_passes_over_single_logs_first(spark, sf001):
    text = plan(jobs.duplicate_log_report(spark, sf001))
    # The distinct counts copy whole rows; below them stands the filter on repeated logs.
    assert "LeftSemi" in text.split("Expand", 1)[1] and "ShuffledHashJoin" in text


def test_reference_data_present(data_root):
    assert os.path.isdir(os.path.join(data_root, "sf0.01"))
