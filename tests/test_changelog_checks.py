"""Full statistics records, checks and repair of the changelogs, and the trade history, on small rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import trades_frame
from tickframe.config import CANDLE_TOPIC, DAY_MS, MINUTE_MS, ROLLING_TOPIC, TRADE_TOPIC
from tickframe.functions.keys import candle_key, instrument_key
from tickframe.functions.wire import candle_value, rolling_value, trade_value
from tickframe.operators.candles import candles
from tickframe.operators.reconcile import reconcile
from tickframe.operators.rolling import rolling_records_with_trades, rolling_snapshot
from tickframe.plans.jobs import repair_stale_states
from tickframe.sources.logs import decode_market_updates, rolling_tickers
from tickframe.streaming.logs import trade_history_load

LOG = ["key", "value", "topic", "partition", "offset", "timestamp"]


def _records(frame, topic, offset, key, value):
    return frame.select(key.alias("key"), value.alias("value"), F.lit(topic).alias("topic"), F.lit(1).alias("partition"),
                        F.lit(offset).cast("long").alias("offset"), F.timestamp_millis(F.lit(offset)).alias("timestamp"))


def _candle_records(frame, offset, deleted=False):
    value = F.lit(None).cast("binary") if deleted else candle_value()
    return _records(frame, CANDLE_TOPIC, offset, candle_key(F.col("instrument_id"), F.col("window_start")), value)


def test_full_record_lists_the_frame(spark):
    trades = trades_frame(spark, [(1, 0, 9, 1), (2, DAY_MS + 7, "10.50", 300), (4, DAY_MS + 5, 3, 0), (3, DAY_MS + 5, -2, 2), (3, DAY_MS + 5, -2, 2)])
    records = rolling_records_with_trades(trades).withColumns({"topic": F.lit(ROLLING_TOPIC), "offset": F.lit(5).cast("long")}).cache()
    listed = [(r.position, r.ts_ms, float(r.price), int(r.quantity)) for r in rolling_tickers(records).orderBy("position").collect()]
    assert listed == [(0, DAY_MS + 5, -2.0, 2), (1, DAY_MS + 5, 3.0, 0), (2, DAY_MS + 7, 10.5, 300)]
    entries = b"".join(bytes([0x12, len(v)]) + v for v in (bytes(r.v) for r in trades.where("seq > 1").distinct().orderBy("ts_ms", "seq").select(trade_value().alias("v")).collect()))
    plain = bytes(rolling_snapshot(trades).select(rolling_value().alias("v")).first().v)
    assert bytes(records.first().value) == plain[:2] + entries + plain[2:]


def test_reconciliation_names_each_difference(spark):
    trades = trades_frame(spark, [(n, n * MINUTE_MS, 5 + n, 1) for n in range(6)])
    built = candles(trades)
    minute = F.col("window_start") / MINUTE_MS
    unreadable = _records(built.where(minute == 2), CANDLE_TOPIC, 4, candle_key(F.col("instrument_id"), F.col("window_start")), F.unhex(F.lit("FF")))
    other = built.withColumn("instrument_id", F.lit(2)).where(minute == 0)
    daily = _records(rolling_snapshot(trades), ROLLING_TOPIC, 9, instrument_key(F.col("instrument_id")), rolling_value())
    updates = (_candle_records(built.where(minute <= 3).withColumn("trade_count", F.lit(7)), 1).union(_candle_records(built.where(minute == 0), 2))
               .union(_candle_records(built.where(minute == 3), 5, deleted=True)).union(unreadable).union(_candle_records(other, 6)).union(daily))
    # The rows of one offset stand for records of different partitions.
    updates = updates.withColumn("partition", F.hash("key"))
    published = decode_market_updates(updates.union(updates))
    found = {(r.kind, r.instrument_id, r.window_start and r.window_start // MINUTE_MS): tuple(r)[3:] for r in reconcile(trades, published).collect()}
    assert found == {("candle", 1, 0): ("match", 1, 1), ("candle", 1, 1): ("differs", 1, 7), ("candle", 1, 2): ("unreadable", 1, None),
                     ("candle", 1, 3): ("missing", 1, None), ("candle", 1, 4): ("missing", 1, None), ("candle", 1, 5): ("missing", 1, None),
                     ("candle", 2, 0): ("unexpected", None, 1), ("rolling", 1, None): ("match", 6, 6)}


def test_repair_publishes_the_newest_state_once(spark, tmp_path):
    built = candles(trades_frame(spark, [(n, n * MINUTE_MS, 5, 1) for n in range(4)]))

    def state(minute, count, offset, deleted=False):
        return _candle_records(built.where(F.col("window_start") == minute * MINUTE_MS).withColumn("trade_count", F.lit(count)), offset, deleted)

    updates = state(0, 1, 10)
    for more in (state(0, 3, 11), state(0, 2, 12), state(1, 1, 13), state(1, 2, 14), state(2, 2, 15), state(2, 1, 16), state(2, 0, 17, True), state(3, 9, 18), state(3, 9, 19), state(3, 4, 20)):
        updates = updates.union(more)
    updates = updates.union(updates)
    stale = repair_stale_states(spark, updates, f"{tmp_path}/first")
    assert sorted((r.window_start // MINUTE_MS, r.current_offset, r.newest_offset) for r in stale.collect()) == [(0, 12, 11), (3, 20, 19)]
    added = spark.read.parquet(f"{tmp_path}/first/changelog")
    assert [r.offset for r in added.orderBy("offset").collect()] == [21, 22]
    repaired = updates.unionByName(added)
    assert repair_stale_states(spark, repaired, f"{tmp_path}/second").count() == 0
    assert spark.read.parquet(f"{tmp_path}/second/changelog").count() == 0


def test_history_takes_each_record_once_whenever_it_comes(spark, tmp_path):
    trades = trades_frame(spark, [(n, n * DAY_MS // 4, 5, 1) for n in range(12)])
    log = trades.select(instrument_key(F.col("instrument_id")).alias("key"), F.when(F.col("seq") == 9, None).when(F.col("seq") == 2, F.unhex(F.lit("FF"))).otherwise(trade_value()).alias("value"),
                        F.lit(TRADE_TOPIC).alias("topic"), F.lit(1).alias("partition"), F.col("seq").alias("offset"), F.timestamp_millis("ts_ms").alias("timestamp"))
    # The newest records come first, then old ones with copies of the first.
    for part in ("offset >= 8", "offset = 9 or offset = 10", "offset < 9"):
        log.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        found = trade_history_load(spark, f"{tmp_path}/log", f"{tmp_path}/out")
    rows = sorted(tuple(r)[2:] for r in found.collect())
    assert rows == [(0, 4, 3, 0, 1, 0, 0, 3), (DAY_MS, 4, 4, 0, 0, 0, 4, 7), (2 * DAY_MS, 4, 3, 1, 0, 0, 8, 11)]
    assert spark.read.parquet(f"{tmp_path}/out/history").count() == 10
