"""Batch jobs against brute-force DuckDB statements over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tickframe.plans import jobs, sql

from conftest import duckdb_rows, normalize

CASES = [
    (jobs.one_minute_candles, sql.ONE_MINUTE_CANDLES_SQL, ["trades"]),
    (jobs.hourly_candles, sql.HOURLY_CANDLES_SQL, ["trades"]),
    (jobs.daily_candles, sql.DAILY_CANDLES_SQL, ["trades"]),
    (jobs.candle_revisions, sql.CANDLE_REVISIONS_SQL, ["trades"]),
    (jobs.turnover_vwap, sql.TURNOVER_VWAP_SQL, ["trades"]),
    (jobs.order_flow, sql.ORDER_FLOW_SQL, ["trades"]),
    (jobs.trade_outliers, sql.TRADE_OUTLIERS_SQL, ["trades"]),
    (jobs.late_trades, sql.LATE_TRADES_SQL, ["trades"]),
    (jobs.late_trade_summary, sql.LATE_TRADE_SUMMARY_SQL, ["trades"]),
    (jobs.out_of_order_trades, sql.OUT_OF_ORDER_TRADES_SQL, ["trades"]),
    (jobs.trade_dedup, sql.TRADE_DEDUP_SQL, ["trades"]),
    (jobs.running_extremes, sql.RUNNING_EXTREMES_SQL, ["trades"]),
    (jobs.rolling_stats, sql.ROLLING_STATS_SQL, ["trades"]),
    (jobs.rolling_snapshot, sql.ROLLING_SNAPSHOT_SQL, ["trades"]),
    (jobs.throttled_rolling_updates, sql.THROTTLED_ROLLING_UPDATES_SQL, ["trades"]),
    (jobs.legacy_candles, sql.LEGACY_CANDLES_SQL, ["trades"]),
    (jobs.throttled_candle_updates, sql.THROTTLED_CANDLE_UPDATES_SQL, ["trades"]),
    (jobs.latest_state, sql.LATEST_STATE_SQL, ["market_updates"]),
    (jobs.coalesce_updates, sql.COALESCE_UPDATES_SQL, ["market_updates"]),
    (jobs.traffic_audit, sql.TRAFFIC_AUDIT_SQL, ["trade_log", "market_updates"]),
    (jobs.decimal_to_wire, sql.DECIMAL_TO_WIRE_SQL, ["trades"]),
    (jobs.candle_backfill, sql.ONE_MINUTE_CANDLES_SQL, ["trades"]),
    (jobs.rolling_backfill, sql.ROLLING_STATS_SQL, ["trades"]),
]


@pytest.mark.parametrize("job,statement,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, statement, tables):
    got = normalize(job(spark, sf001).collect())
    want = normalize(duckdb_rows(sf001, statement, tables))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("job,statement,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, job, statement, tables):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert normalize(job(spark, odd).collect()) == normalize(duckdb_rows(odd, statement, tables))
