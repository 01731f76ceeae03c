"""Order flow, volatility and bad ticks, on small trades made up for the test."""

from __future__ import annotations

import random
from decimal import Decimal
from math import log, sqrt
from statistics import median

import pytest

from tickframe.config import DAY_MS, MINUTE_MS
from tickframe.operators.movement import order_flow, realized_volatility, trade_outliers

TRADES = "seq long, ts_ms long, order_id long, instrument_id int, side string, price decimal(18,2), quantity decimal(18,0)"


def _trades(spark, rows):
    return spark.createDataFrame([(n, ts, 0, i, side, Decimal(p), Decimal(q)) for n, ts, i, side, p, q in rows], TRADES)


def test_balance_of_buys_and_sells_goes_on(spark):
    rows = [(1, 0, 1, "BUY", "1", 5), (1, 0, 1, "BUY", "1", 5), (2, 9, 1, "SELL", "1", 2), (3, 5 * MINUTE_MS, 1, "SELL", "1", 4), (4, 0, 2, "SELL", "1", 0)]
    found = sorted(tuple(map(int, r)) for r in order_flow(_trades(spark, rows)).collect())
    assert found == [(1, 0, 5, 2, 1, 1, 3), (1, 5 * MINUTE_MS, 0, 4, 0, 1, -1), (2, 0, 0, 0, 0, 1, 0)]


def test_volatility_skips_candles_without_a_price(spark):
    closes = [(0, "100"), (MINUTE_MS, "0"), (2 * MINUTE_MS, "110"), (9 * MINUTE_MS, "100"), (DAY_MS, "100"), (2 * DAY_MS, "-5")]
    rows = [(k, ts, 1, "BUY", p, 1) for k, (ts, p) in enumerate(closes)] + [(99, 0, 2, "BUY", "7", 1)]
    found = {(r.instrument_id, r.day_start): (r.returns, r.volatility) for r in realized_volatility(_trades(spark, rows)).collect()}
    assert found == {(1, 0): (2, pytest.approx(sqrt(2) * log(1.1))), (1, DAY_MS): (1, 0.0)}


def test_bad_ticks_stand_out_from_their_neighbours(spark):
    rows = [(k, k, 1, "BUY", p, 1) for k, p in enumerate(["5.00", "5.10", "0.00", "5.20", "5.10"])] + [(9, 0, 2, "BUY", "0.00", 1)]
    assert [tuple(r) for r in trade_outliers(_trades(spark, rows)).collect()] == [(2, 1, 2, Decimal("0.00"), Decimal("5.100"))]


def test_blocks_do_not_change_what_stands_out(spark):
    rng = random.Random(4)
    rows = [(k, rng.randrange(300), 1 + (k % 7 == 0), "BUY", str(rng.choice([-1, 0, 8, 9, 10, 10, 11, 12])), 1) for k in range(400)]
    want = set()
    for i in (1, 2):
        own = sorted((ts, n, Decimal(p)) for n, ts, j, _, p, _ in rows if j == i)
        for k, (_, n, p) in enumerate(own):
            m = median(x[2] for x in own[max(0, k - 10):k] + own[k + 1:k + 11])
            if abs(p - m) * 5 > abs(m):
                want.add((n, m))
    found = trade_outliers(_trades(spark, rows), block_rows=16).collect()
    assert {(r.seq, r.median_price) for r in found} == want and len(found) == len(want)
