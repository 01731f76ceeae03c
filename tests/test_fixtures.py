"""Small hand-built cases: boundaries, ties, lateness, folds, wire bytes, intake and fan-out."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tickframe.functions import wire
from tickframe.operators import candles, rolling

from conftest import trades_frame

T0 = 1_704_067_200_000
H = 3_600_000


def test_candle_boundaries_follow_arrival_order(spark):
    t = trades_frame(spark, [(0, T0 + 1000, 5, 10), (1, T0 + 20000, 8, 1), (2, T0 + 59999, 3, 4),
                             (3, T0 + 30000, 6, 5), (4, T0 + 60000, 7, 2)])
    rows = {r.window_start - T0: r for r in candles.candles(t).collect()}
    first, second = rows[0], rows[60000]
    assert (first.open, first.high, first.low, first.close) == (Decimal("5.00"), Decimal("8.00"),
                                                                 Decimal("3.00"), Decimal("6.00"))
    assert (first.volume, first.trade_count, first.start_time - T0, first.end_time - T0) == (20, 4, 1000, 30000)
    assert (second.open, second.volume, second.trade_count) == (Decimal("7.00"), 2, 1)


def test_copies_count_once(spark):
    t = trades_frame(spark, [(0, T0, 5, 10), (0, T0, 5, 10), (1, T0 + 1, 6, 1)])
    (row,) = candles.candles(t).collect()
    assert (row.volume, row.trade_count) == (11, 2)


def test_rolling_frame_closed_at_both_ends(spark):
    t = trades_frame(spark, [(0, T0, 20, 1), (1, T0 + H, 8, 2), (2, T0 + 2 * H, 12, 3), (3, T0 + 24 * H, 11, 4),
                             (4, T0 + 27 * H, 15, 5), (5, T0 + 60 * H, 9, 6)])
    got = {r.seq: r for r in rolling.rolling_stats(t).collect()}
    assert [got[i].trade_count for i in range(6)] == [1, 2, 3, 4, 2, 1]
    assert [got[i].volume for i in range(6)] == [1, 3, 6, 10, 9, 6]
    assert [got[i].open for i in range(6)] == [Decimal(x) for x in (20, 20, 20, 20, 11, 9)]
    assert [got[i].price_change for i in range(6)] == [Decimal(x) for x in (0, -12, -8, -9, 4, 0)]
    assert [got[i].low for i in range(6)] == [Decimal(x) for x in (20, 8, 8, 8, 11, 9)]
    (snap,) = rolling.rolling_snapshot(t).collect()
    assert (snap.seq, snap.trade_count, snap.open) == (5, 1, Decimal("9.00"))
    ext = {r.seq: r for r in rolling.running_extremes(t).collect()}
    assert (ext[5].all_time_high, ext[5].all_time_low) == (Decimal("20.00"), Decimal("8.00"))


def test_rolling_ties_exclude_later_same_millisecond(spark):
    day = 86_400_000
    t = trades_frame(spark, [(0, T0 + 1000, 1, 1), (1, T0 + 1000, 1, 1), (2, T0 + 1000 + day, 1, 1),
                             (3, T0 + 1000 + day, 1, 1), (4, T0 + 1001 + day, 1, 1)])
    for block in (H, 86_400_000):
        got = {r.seq: r.trade_count for r in rolling.rolling_stats(t, block_ms=block).collect()}
        assert [got[i] for i in range(5)] == [1, 2, 3, 4, 3]


def test_legacy_replay_evicts_one_trade_per_arrival(spark):
    t = trades_frame(spark, [(0, T0, 20, 1), (1, T0 + H, 8, 2), (2, T0 + 2 * H, 12, 3), (3, T0 + 24 * H, 11, 4),
                             (4, T0 + 27 * H, 15, 5), (5, T0 + 60 * H, 9, 6)])
    last = {r.seq: r for r in rolling.legacy_rolling_replay(t).collect()}[5]
    assert (last.open, last.high, last.low, last.price_change, last.volume, last.trade_count) == (
        Decimal("12.00"), Decimal("20.00"), Decimal("0.00"), Decimal("-3.00"), 18, 4)


def test_trade_record_bytes_and_round_trip(spark):
    t = trades_frame(spark, [(0, T0, 5, 10)]).withColumn("instrument_id", F.lit(0))
    (row,) = t.select(wire.trade_value().alias("v"), wire.trade_value_whole().alias("w")).collect()
    assert bytes(row.v).hex() == "0880e8c792cc312a02080a3a0508f4031002"
    assert bytes(row.w).hex() == "0880e8c792cc312a02080a3a0408051002"
    decoded = wire.decode_message(bytes(row.v), wire.TRADE_FIELDS)
    assert decoded == {"ts_ms": T0, "order_id": 0, "instrument_id": 0, "quantity": (10, 0), "side": 0,
                       "price": (500, 2)}


def test_decoder_flags_malformed_bytes():
    import pytest

    # truncated varint, length past the end, wrong wire type, side 2, group wire type: made up for the test
    for bad in (b"\x08", b"\x3a\x05\x08", b"\x0a\x01\x00", b"\x30\x02", b"\x0f"):
        with pytest.raises(wire.WireError):
            wire.decode_message(bad, wire.TRADE_FIELDS)
    # unknown fields are skipped, a repeated scalar keeps its last value
    assert wire.decode_message(b"\x08\x01\x08\x02\x58\x07", wire.TRADE_FIELDS)["ts_ms"] == 2


def test_negative_int_takes_ten_bytes(spark):
    df = spark.createDataFrame([(-1,)], "instrument_id int")
    (row,) = df.select(F.expr("unhex(concat(" + wire._int_field_sql(4, "instrument_id") + "))").alias("v")).collect()
    assert bytes(row.v).hex() == "20ffffffffffffffffff01"
    assert wire.decode_message(bytes(row.v), wire.TRADE_FIELDS)["instrument_id"] == -1
