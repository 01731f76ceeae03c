"""Checking the published changelogs: against recomputed values, and for old states published again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.config import KIND_CANDLE, KIND_ROLLING
from tickframe.operators.candles import candles
from tickframe.operators.dedup import LOG_RECORD_KEY
from tickframe.operators.lateness import on_time_trades
from tickframe.operators.rolling import rolling_snapshot
from tickframe.operators.scan import running_aggregate
from tickframe.schemas import PRICE_CHANGE

STATE_KEY = ["kind", "instrument_id", "window_start"]
MEASURES = ["open", "high", "low", "close", "price_change", "volume", "trade_count", "start_time", "end_time"]


def reconcile(trades: DataFrame, published: DataFrame) -> DataFrame:
    """Compare the candles and 24-hour statistics of ``trades`` with the latest published ones.

    ``trades`` are distinct trades of the log, ``published`` decoded changelog
    records.  ``status`` is missing, unexpected, unreadable, match or differs.
    Both sides meet in one aggregate by key, where an absent window start is a
    value like any other.
    """
    live = candles(on_time_trades(trades, deduplicated=True), deduplicated=True).select(
        F.lit(KIND_CANDLE).alias("kind"), "*", F.lit(None).cast(PRICE_CHANGE).alias("price_change"))
    daily = rolling_snapshot(trades, deduplicated=True).select(
        F.lit(KIND_ROLLING).alias("kind"), "*", F.lit(None).cast("bigint").alias("window_start"))
    expected = live.select(*STATE_KEY, *MEASURES).unionByName(daily.select(*STATE_KEY, *MEASURES)).select(
        *STATE_KEY, F.struct(*MEASURES).alias("expected"))
    latest = published.where("instrument_id is not null").groupBy(*STATE_KEY).agg(
        F.max_by(F.struct(F.struct(*MEASURES).alias("published"), "error"), "offset").alias("r")).select(*STATE_KEY, "r.*")
    latest = latest.where("error is null or error <> 'null_value'")
    both = expected.unionByName(latest, allowMissingColumns=True).groupBy(*STATE_KEY).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("expected", "published", "error")])
    status = (F.when(F.col("published").isNull(), "missing").when(F.col("expected").isNull(), "unexpected")
              .when(F.col("error").isNotNull(), "unreadable").when(F.col("expected").eqNullSafe(F.col("published")), "match").otherwise("differs"))
    return both.select(*STATE_KEY, status.alias("status"), F.col("expected.trade_count").alias("expected_count"),
                       F.col("published.trade_count").alias("published_count"))


def stale_states(decoded: DataFrame, updates: DataFrame) -> DataFrame:
    """Keys whose current record is behind an earlier one, with that newest record's key, value and time.

    A candle's progress is its trade count, that of 24-hour statistics their end
    time.  Records that cannot be read are passed over; deleted keys stay deleted.
    Only places in the log are compared; the few records needed are fetched after that.
    """
    readable = F.col("error").isNull()
    progress = F.when(F.col("kind") == KIND_CANDLE, F.col("trade_count")).otherwise(F.col("end_time")).alias("progress")
    states = decoded.where("instrument_id is not null").groupBy(*STATE_KEY).agg(
        F.max_by(F.coalesce("error", F.lit("")), "offset").alias("last_error"),
        F.max(F.when(readable, F.struct("offset", progress))).alias("current"),
        F.max(F.when(readable, F.struct(progress, "offset", "topic", "partition"))).alias("newest"))
    stale = states.where("last_error <> 'null_value' and current.progress < newest.progress").select(
        *STATE_KEY, "newest.topic", "newest.partition", F.col("current.offset").alias("current_offset"), "newest.offset")
    return updates.join(stale, LOG_RECORD_KEY).dropDuplicates(LOG_RECORD_KEY).select(
        *STATE_KEY, "topic", "partition", "current_offset", F.col("offset").alias("newest_offset"), "key", "value", "timestamp")


def repair_records(stale: DataFrame, updates: DataFrame) -> DataFrame:
    """The newest records of ``stale`` keys once more, with offsets after the last of their partition."""
    ends = updates.groupBy("topic", "partition").agg(F.max("offset").alias("_end"))
    log = F.concat_ws("/", "topic", "partition")
    numbered = running_aggregate(stale.withColumn("_log", log), "_log", "newest_offset", [("_n", "count", "newest_offset")])
    return numbered.join(ends, ["topic", "partition"]).select(
        "key", "value", "topic", "partition", (F.col("_end") + F.col("_n")).alias("offset"), "timestamp")
