"""Series without holes, correlations, feed latency and snapshots, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from conftest import trades_frame
from tickframe.config import HOUR_MS, MINUTE_MS
from tickframe.operators.series import candles_with_gaps, return_correlation

TRADES = "seq long, ts_ms long, order_id long, instrument_id int, side string, price decimal(18,2), quantity decimal(18,0)"
SESSIONS = "session_id string, connected_ms long, disconnected_ms long"


def test_empty_minutes_carry_the_close(spark):
    trades = trades_frame(spark, [(1, 10, 4, 2), (2, 20, 5, 1), (2, 20, 5, 1), (3, 3 * MINUTE_MS + 5, 6, 1)])
    found = sorted((r.window_start // MINUTE_MS, r.open, r.close, r.volume, r.trade_count, r.start_time, r.end_time) for r in candles_with_gaps(trades).collect())
    assert found == [(0, 4, 5, 3, 2, 10, 20), (1, 5, 5, 0, 0, None, None), (2, 5, 5, 0, 0, None, None),
                     (3, 6, 6, 1, 1, 3 * MINUTE_MS + 5, 3 * MINUTE_MS + 5)]


@pytest.mark.parametrize("minutes", [999, 1000, 1001, 2500])
def test_long_gaps_have_every_minute_once(spark, minutes):
    rows = candles_with_gaps(trades_frame(spark, [(1, 0, 4, 2), (2, minutes * MINUTE_MS, 6, 1)])).collect()
    assert sorted(r.window_start for r in rows) == [m * MINUTE_MS for m in range(minutes + 1)]
    assert all(r.window_end == r.window_start + MINUTE_MS for r in rows)


def test_correlation_equals_numpy(spark):
    prices = {1: [10, 12, None, 9, 11, 11], 2: [None, 50, 55, 40, None, 44], 3: [5, None, None, None, None, None], 4: [None] * 5 + [3], 5: [10, 20, -1, 10, 30, 0]}
    rows = [(10 * i + h, h * HOUR_MS + 7, 0, i, "BUY", Decimal(p), Decimal(1)) for i, series in prices.items() for h, p in enumerate(series) if p is not None]
    found = {(r.instrument_a, r.instrument_b): (r.hours, r.correlation) for r in return_correlation(spark.createDataFrame(rows, TRADES)).collect()}

    returns = {}
    for i, series in prices.items():
        held = None
        for h, p in enumerate(series):
            now = p if p is not None and p > 0 else held
            if held is not None:
                returns.setdefault(i, {})[h] = now / held - 1
            held = now
    want = {}
    for a in returns:
        for b in returns:
            hours = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(hours) >= 2:
                x, y = ([returns[i][h] for h in hours] for i in (a, b))
                want[a, b] = (len(hours), None if len(set(x)) == 1 or len(set(y)) == 1 else np.corrcoef(x, y)[0, 1])
    assert found.keys() == want.keys() and (1, 3) in want
    for pair, (hours, value) in want.items():
        assert found[pair] == (hours, value if value is None else pytest.approx(value, abs=1e-12))
