"""Batch jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``<name>.parquet``) and returns its result as a DataFrame.
Jobs that write tables (logs, changelogs, upsert tables, quarantines) put
them in a fresh folder under the session's work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.config import CANDLE_TOPIC, DAY_MS, HOUR_MS, MINUTE_MS, ROLLING_TOPIC
from tickframe.functions.decimals import decimal_to_unscaled, whole_price_unscaled
from tickframe.functions.feed_json import candle_json, rolling_json
from tickframe.functions.keys import candle_key, instrument_key, log_partition
from tickframe.functions.wire import candle_value, rolling_value, trade_value
from tickframe.operators import activity, audit, candles, changelog, feed, lateness, movement, orders, reconcile, rolling, series
from tickframe.operators.dedup import dedup_trades
from tickframe.plans.intake import run_intake
from tickframe.plans.tables import UpsertTable
from tickframe.session import fresh_path
from tickframe.sources import logs
from tickframe.sources.tables import read_table

# Start of the changelog tail: 2026-03-08 00:00:00 UTC in epoch milliseconds.
TAIL_START_MS = 1_772_928_000_000


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trades")


# --- candles ---------------------------------------------------------------

def one_minute_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.candles(_trades(spark, tables_dir), MINUTE_MS)


def hourly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.candles(_trades(spark, tables_dir), HOUR_MS)


def daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.candles(_trades(spark, tables_dir), DAY_MS)


def candle_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.candle_revisions(_trades(spark, tables_dir))


def turnover_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.turnover_vwap(_trades(spark, tables_dir))


def candles_with_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.candles_with_gaps(_trades(spark, tables_dir))


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.return_correlation(_trades(spark, tables_dir))


def instrument_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.instrument_activity(_trades(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


def market_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.market_movers(_trades(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


def order_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.order_flow(_trades(spark, tables_dir))


def realized_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.realized_volatility(_trades(spark, tables_dir))


def trade_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.trade_outliers(_trades(spark, tables_dir))


def legacy_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.legacy_candles(lateness.on_time_trades(_trades(spark, tables_dir)))


def trade_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_trades(_trades(spark, tables_dir))


# --- lateness --------------------------------------------------------------

def late_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.late_trades(_trades(spark, tables_dir))


def late_trade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.late_trade_summary(_trades(spark, tables_dir))


def out_of_order_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.out_of_order_trades(_trades(spark, tables_dir))


def throttled_candle_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.throttled_candle_updates(lateness.on_time_trades(_trades(spark, tables_dir)), None)


# --- 24-hour statistics ----------------------------------------------------

def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.rolling_stats(_trades(spark, tables_dir))


def rolling_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.rolling_snapshot(_trades(spark, tables_dir))


def rolling_snapshot_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.rolling_snapshot_with_trades(_trades(spark, tables_dir))


def running_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.running_extremes(_trades(spark, tables_dir))


def throttled_rolling_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.throttled_rolling_updates(rolling.rolling_stats(_trades(spark, tables_dir)))


def legacy_rolling_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.legacy_rolling_replay(_trades(spark, tables_dir))


# --- backfills into upsert tables ---------------------------------------------

def backfill_candles(spark: SparkSession, trades: DataFrame, path: str) -> DataFrame:
    """Upsert the candles of ``trades`` into the candle table at ``path`` and return its content."""
    table = UpsertTable(spark, path, ["instrument_id", "window_start"])
    table.upsert(candles.candles(trades), only_changes=True)
    return table.current()


def backfill_rolling(spark: SparkSession, trades: DataFrame, path: str) -> DataFrame:
    """Upsert per-trade 24-hour statistics into the table at ``path`` (keyed by seq) and return it."""
    table = UpsertTable(spark, path, ["seq"])
    table.upsert(rolling.rolling_stats(trades), only_changes=True)
    return table.current()


def candle_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = backfill_candles(spark, _trades(spark, tables_dir), fresh_path(spark, "candle_table"))
    return out.select(*candles.CANDLE_COLUMNS)


def rolling_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = backfill_rolling(spark, _trades(spark, tables_dir), fresh_path(spark, "rolling_table"))
    return out.select(*rolling.ROLLING_COLUMNS)


# --- changelog sinks --------------------------------------------------------

def publish_candle_changelog(spark: SparkSession, trades: DataFrame, path: str) -> DataFrame:
    """Write one candle record per on-time trade to the candle changelog table at ``path``."""
    recs = changelog.candle_changelog_records(lateness.on_time_trades(trades), None)
    recs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_rolling_changelog(spark: SparkSession, trades: DataFrame, path: str) -> DataFrame:
    """Write one 24-hour statistics record per trade to the statistics changelog table at ``path``."""
    recs = changelog.rolling_changelog_records(rolling.rolling_stats(trades))
    recs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def candle_changelog_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = publish_candle_changelog(spark, _trades(spark, tables_dir), fresh_path(spark, "candle_changelog"))
    return out.select(*changelog.SINK_COLUMNS)


def rolling_changelog_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = publish_rolling_changelog(spark, _trades(spark, tables_dir), fresh_path(spark, "rolling_changelog"))
    return out.select(*changelog.SINK_COLUMNS)


def rolling_publish_with_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each instrument's current statistics, trade list included, to a changelog table and return them."""
    path = fresh_path(spark, "rolling_with_trades")
    records = rolling.rolling_records_with_trades(_trades(spark, tables_dir))
    records.withColumn("topic", F.lit(ROLLING_TOPIC)).write.parquet(path)
    return spark.read.parquet(path).drop("topic")


# --- wire records --------------------------------------------------------------

def trade_records_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_trades(_trades(spark, tables_dir)).select("seq", trade_value().alias("value"))


def candle_records_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = candles.candles(_trades(spark, tables_dir))
    return c.select("instrument_id", "window_start",
                    candle_key(F.col("instrument_id"), F.col("window_start")).alias("key"),
                    candle_value().alias("value"))


def rolling_records_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = rolling.rolling_snapshot(_trades(spark, tables_dir))
    return r.select("instrument_id", instrument_key(F.col("instrument_id")).alias("key"),
                    rolling_value().alias("value"))


def decimal_to_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = dedup_trades(_trades(spark, tables_dir))
    return t.select("seq", decimal_to_unscaled(F.col("price"), 2).alias("price_unscaled"),
                    F.lit(2).alias("price_scale"),
                    decimal_to_unscaled(F.col("quantity"), 0).alias("quantity_unscaled"),
                    F.lit(0).alias("quantity_scale"), whole_price_unscaled(F.col("price")).alias("whole_price_unscaled"))


def trade_records_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.decode_trade_records(read_table(spark, tables_dir, "trade_log"))


def _scanned_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The log's trades, once per partition and offset; ``skipped`` beside them counts the other records by error."""
    path = fresh_path(spark, name)
    logs.decode_trade_records(read_table(spark, tables_dir, "trade_log")).write.parquet(f"{path}/decoded")
    decoded = spark.read.parquet(f"{path}/decoded")
    logs.skipped_records(decoded).write.parquet(f"{path}/skipped")
    return logs.scan_trade_log(decoded)


def trade_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scanned_log(spark, tables_dir, "trade_log_scan")


def decimal_from_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.wire_decimals(read_table(spark, tables_dir, "trade_log"))


def rekey_by_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.rekey_by_instrument(read_table(spark, tables_dir, "trade_log"))


def candles_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candles.candles(_scanned_log(spark, tables_dir, "candles_from_log"), deduplicated=True)


def rolling_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.rolling_snapshot(_scanned_log(spark, tables_dir, "rolling_from_log"), deduplicated=True)


# --- changelogs and the feed -------------------------------------------------

def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_updates")


def market_update_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.decode_market_updates(_updates(spark, tables_dir))


def rolling_ticker_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.rolling_tickers(_updates(spark, tables_dir))


def candle_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.candle_view(logs.decode_market_updates_full(_updates(spark, tables_dir)))


def rolling_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.rolling_view(logs.decode_market_updates_full(_updates(spark, tables_dir)))


def feed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_messages(logs.decode_market_updates_full(_updates(spark, tables_dir)))


def market_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_messages(logs.decode_market_updates_full(_updates(spark, tables_dir)))


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_sessions")


def _feed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's messages without their text, written once: the jobs on deliveries read them several times."""
    path = fresh_path(spark, "feed_times")
    market_feed(spark, tables_dir).drop("json").write.parquet(path)
    return spark.read.parquet(path)


def subscriber_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.fan_out(_feed_times(spark, tables_dir), _sessions(spark, tables_dir)).select(
        "session_id", "topic", "partition", "offset", "kind", "ts_ms")


def feed_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.delivery_counts(_feed_times(spark, tables_dir), _sessions(spark, tables_dir))


def feed_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.audience(_feed_times(spark, tables_dir), _sessions(spark, tables_dir))


def feed_reach_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.reach_by_hour(_feed_times(spark, tables_dir), _sessions(spark, tables_dir))


def session_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.session_lag(logs.decode_market_updates_full(_updates(spark, tables_dir)), _sessions(spark, tables_dir))


def session_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.session_snapshot(market_feed(spark, tables_dir), _sessions(spark, tables_dir))


def changelog_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconcile(_scanned_log(spark, tables_dir, "reconciliation"), market_update_decode(spark, tables_dir))


def repair_stale_states(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Append the newest state of each stale key to the changelog, as a segment at ``path``, and list those keys.

    Over the changelog with that segment, a second run finds and appends nothing.
    """
    reconcile.stale_states(logs.decode_market_updates(updates), updates).write.parquet(f"{path}/stale")
    stale = spark.read.parquet(f"{path}/stale")
    reconcile.repair_records(stale, updates).write.parquet(f"{path}/changelog")
    return stale


def stale_state_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    stale = repair_stale_states(spark, _updates(spark, tables_dir), fresh_path(spark, "stale_state_repair"))
    return stale.select("kind", "instrument_id", "window_start", "partition", "current_offset", "newest_offset", "value")


def latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.latest_state(_updates(spark, tables_dir))


def coalesce_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.coalesce_updates(_updates(spark, tables_dir))


COMPACTED_COLUMNS = ["topic", "key", "offset", "kind", "instrument_id", "window_start", "open", "high", "low",
                     "close", "price_change", "volume", "trade_count", "start_time", "end_time", "error"]


def compact_changelogs(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Upsert the latest decoded record per (topic, key) into the compacted table at ``path``.

    The offset is the version: a replayed or older record never replaces a
    newer one, and a NULL value is written as a tombstone that deletes the key.
    """
    latest = updates.groupBy("topic", "key").agg(
        F.max_by(F.struct("partition", "offset", "value", "timestamp"), "offset").alias("_r")).select(
        "topic", "key", *[F.col(f"_r.{c}").alias(c) for c in ("partition", "offset", "value", "timestamp")])
    decoded = logs.market_columns(logs.decode_market_updates_full(latest, deduplicate=False))
    rows = latest.select("topic", "partition", "offset", "key", F.col("value").isNull().alias("_tomb")).join(
        decoded, ["topic", "partition", "offset"])
    table = UpsertTable(spark, path, ["topic", "key"], version_col="offset")
    table.upsert(rows.select(*COMPACTED_COLUMNS, "_tomb"), deleted_col="_tomb")
    return table.current()


def changelog_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = compact_changelogs(spark, _updates(spark, tables_dir), fresh_path(spark, "compacted"))
    return out.select(*COMPACTED_COLUMNS)


def changelog_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.changelog_tail(_updates(spark, tables_dir), TAIL_START_MS)


def traffic_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.traffic_audit(read_table(spark, tables_dir, "trade_log"), _updates(spark, tables_dir))


# --- orders -----------------------------------------------------------------

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_requests")


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.validate_orders(_requests(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


def order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.parse_orders(_requests(spark, tables_dir))


def order_exact_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.exact_amounts(_requests(spark, tables_dir))


def order_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = fresh_path(spark, "order_validate")
    validated = _validated(spark, tables_dir)
    validated.write.mode("overwrite").parquet(f"{out_dir}/validated")
    validated = spark.read.parquet(f"{out_dir}/validated")
    orders.quarantine(validated, _requests(spark, tables_dir)).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine")
    return validated.select("request_id", "reject_reason")


def execution_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.execution_reports(_validated(spark, tables_dir))


def order_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.reject_summary(_validated(spark, tables_dir))


def _order_trades(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Accepted requests as trades; rejects are written to a quarantine under ``out_dir``."""
    validated = _validated(spark, tables_dir)
    validated.write.mode("overwrite").parquet(f"{out_dir}/validated")
    validated = spark.read.parquet(f"{out_dir}/validated")
    orders.quarantine(validated, _requests(spark, tables_dir)).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine")
    return orders.reports_as_trades(orders.execution_reports(validated))


def order_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = _order_trades(spark, tables_dir, fresh_path(spark, "order_candles"))
    return candles.candles(trades, deduplicated=True)


def order_rolling_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades = _order_trades(spark, tables_dir, fresh_path(spark, "order_rolling"))
    return rolling.rolling_snapshot(trades)


def _intake(spark: SparkSession, tables_dir: str, name: str) -> dict[str, DataFrame]:
    return run_intake(spark, _requests(spark, tables_dir), read_table(spark, tables_dir, "instruments"),
                      read_table(spark, tables_dir, "trade_log"), fresh_path(spark, name))


def trade_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _intake(spark, tables_dir, "trade_log_append")["receipts"]


def order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _intake(spark, tables_dir, "order_intake")["outcomes"]


def end_to_end_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders to subscriber messages: intake, both changelogs, JSON and fan-out."""
    out_dir = fresh_path(spark, "end_to_end_feed")
    written = run_intake(spark, _requests(spark, tables_dir), read_table(spark, tables_dir, "instruments"),
                         read_table(spark, tables_dir, "trade_log"), f"{out_dir}/intake")
    trades = orders.reports_as_trades(orders.execution_reports(written["validated"]))
    trades.write.mode("overwrite").parquet(f"{out_dir}/trades")
    trades = spark.read.parquet(f"{out_dir}/trades")

    stats = rolling.rolling_stats(trades, deduplicated=True)
    stats.write.mode("overwrite").parquet(f"{out_dir}/rolling")
    stats = spark.read.parquet(f"{out_dir}/rolling")
    revisions = candles.candle_revisions(lateness.on_time_trades(trades, deduplicated=True), None, deduplicated=True)
    revisions.write.mode("overwrite").parquet(f"{out_dir}/candle_revisions")
    revisions = spark.read.parquet(f"{out_dir}/candle_revisions")

    changelog.as_log_records(changelog.rolling_changelog_records(stats), ROLLING_TOPIC).write.mode(
        "overwrite").parquet(f"{out_dir}/rolling_changelog")
    candle_recs = revisions.select(
        "seq", candle_key(F.col("instrument_id"), F.col("window_start")).alias("key"),
        candle_value().alias("value"), log_partition(F.col("instrument_id")).alias("partition"),
        F.timestamp_millis(F.col("end_time")).alias("timestamp"))
    changelog.as_log_records(candle_recs, CANDLE_TOPIC).write.mode("overwrite").parquet(f"{out_dir}/candle_changelog")

    def text(c):
        return F.col(c).cast("string")

    candle_msgs = revisions.select(
        F.col("seq").alias("request_id"), F.lit("candle").alias("kind"), "instrument_id",
        F.col("end_time").alias("ts_ms"),
        candle_json(F.col("instrument_id"), text("volume"), text("open"), text("high"), text("low"), text("close"),
                    F.col("trade_count"), F.col("start_time"), F.col("end_time")).alias("json"))
    rolling_msgs = stats.select(
        F.col("seq").alias("request_id"), F.lit("rolling").alias("kind"), "instrument_id",
        F.col("end_time").alias("ts_ms"),
        rolling_json(F.col("instrument_id"), text("volume"), text("price_change"), text("open"), text("high"),
                     text("low"), text("close"), F.col("trade_count"), F.col("start_time"),
                     F.col("end_time")).alias("json"))
    messages = candle_msgs.unionByName(rolling_msgs)
    delivered = feed.fan_out(messages, _sessions(spark, tables_dir))
    return delivered.select("session_id", "request_id", "kind", "instrument_id", "ts_ms", "json")

