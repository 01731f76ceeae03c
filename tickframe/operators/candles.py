"""Candlesticks: open, high, low, close, volume and trade count per window.

Open and close follow arrival order (``seq``), not time order: open is the
window's first trade to arrive, close its last.  ``start_time`` and
``end_time`` are those trades' timestamps, not the window bounds.  Windows
are epoch-aligned ``[start, start + size)`` and only windows holding a trade
have a row.  Nothing is dropped for lateness here; ``lateness`` has the
zero-grace rule used by the live service.

Plan: one exchange on ``seq`` removes copies, then a hash aggregate on
(instrument, window) with map-side partial aggregation; ``min_by``/``max_by``
on the scalar ``seq`` keep the aggregate in ``HashAggregate``.  A hot
instrument is cut by window, and partial aggregation bounds what each task
sends for any window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.config import MINUTE_MS
from tickframe.operators.dedup import dedup_trades
from tickframe.schemas import CANDLE_COLUMNS, PRICE, VOLUME


def window_start(ts_ms: Column, size_ms: int) -> Column:
    """``ts_ms`` rounded down to a multiple of ``size_ms`` (epoch-aligned, also below 0)."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms).cast("bigint"))


def _measures() -> list[Column]:
    return [
        F.min_by("price", "seq").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "seq").alias("close"),
        F.sum("quantity").cast(VOLUME).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.min_by("ts_ms", "seq").alias("start_time"),
        F.max_by("ts_ms", "seq").alias("end_time"),
    ]


def candles(trades: DataFrame, size_ms: int = MINUTE_MS, deduplicated: bool = False) -> DataFrame:
    """One row per instrument and window of ``size_ms`` holding at least one trade."""
    t = trades if deduplicated else dedup_trades(trades)
    t = t.select("instrument_id", window_start(F.col("ts_ms"), size_ms).alias("window_start"),
                 "seq", "ts_ms", "price", "quantity")
    out = (t.groupBy("instrument_id", "window_start").agg(*_measures())
           .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))
    return out.select(*CANDLE_COLUMNS)


REVISION_COLUMNS = ["seq", "instrument_id", "window_start", "open", "high", "low", "close", "volume",
                    "trade_count", "start_time", "end_time"]


def candle_revisions(trades: DataFrame, size_ms: int | None = MINUTE_MS, deduplicated: bool = False) -> DataFrame:
    """The candle as it stood after each trade: the unthrottled changelog, one row per trade.

    Without ``size_ms``, trades have their ``window_start``, as those of
    ``lateness.on_time_trades`` do; they are then not dealt out by it again.

    A running frame over (instrument, window) ordered by ``seq``; each window
    is its own window partition, so the sort is bounded by one window's trades.
    """
    t = trades if deduplicated else dedup_trades(trades)
    if size_ms:
        t = t.withColumn("window_start", window_start(F.col("ts_ms"), size_ms))
    w = (Window.partitionBy("instrument_id", "window_start").orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return t.select(
        "seq", "instrument_id", "window_start",
        F.first("price").over(w).alias("open"),
        F.max("price").over(w).alias("high"),
        F.min("price").over(w).alias("low"),
        F.col("price").alias("close"),
        F.sum("quantity").over(w).cast(VOLUME).alias("volume"),
        F.count(F.lit(1)).over(w).alias("trade_count"),
        F.first("ts_ms").over(w).alias("start_time"),
        F.col("ts_ms").alias("end_time"),
    )


def turnover_vwap(trades: DataFrame, size_ms: int = MINUTE_MS, deduplicated: bool = False) -> DataFrame:
    """Exact turnover (sum of price x quantity) and volume-weighted price per candle.

    ``vwap = turnover / volume`` rounded half-even to cents, computed with an
    exact integer quotient and remainder (decimal division would round twice);
    NULL when the volume is 0.
    """
    t = trades if deduplicated else dedup_trades(trades)
    agg = (t.select("instrument_id", window_start(F.col("ts_ms"), size_ms).alias("window_start"),
                    (F.col("price") * F.col("quantity")).alias("notional"), "quantity")
           .groupBy("instrument_id", "window_start")
           .agg(F.sum("notional").cast("decimal(38,2)").alias("turnover"),
                F.sum("quantity").cast(VOLUME).alias("volume")))
    cents = F.abs(F.col("turnover") * F.lit(100)).cast("decimal(38,0)")
    vol = F.abs(F.col("volume")).cast("decimal(38,0)")
    quotient = F.expr("abs(cast(turnover * 100 as decimal(38,0))) div abs(cast(volume as decimal(38,0)))")
    remainder = cents - quotient.cast("decimal(38,0)") * vol
    twice = remainder * F.lit(2)
    rounded = (quotient + F.when((twice > vol) | ((twice == vol) & (F.pmod(quotient, F.lit(2)) == 1)), 1)
               .otherwise(0))
    negative = (F.col("turnover") < 0) != (F.col("volume") < 0)
    signed = F.when(negative, -rounded).otherwise(rounded)
    vwap = (signed.cast("decimal(20,0)") / F.lit(100)).cast(PRICE)
    return agg.select("instrument_id", "window_start", "turnover", "volume",
                      F.when(F.col("volume") != 0, vwap).alias("vwap"))


LEGACY_CANDLE_COLUMNS = ["instrument_id", "window_start", "open", "high", "low", "close", "volume",
                         "trade_count", "start_time", "end_time"]


def legacy_candles(on_time: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Candles as the older service published them, for reconciliation.

    Its record starts with every field at 0, so open is the first non-zero
    price (0 if none), high is ``max(0, prices)`` and low ``min(0, prices)``.
    Takes deduplicated trades that are not late (``lateness.on_time_trades``).
    """
    t = on_time.select("instrument_id", window_start(F.col("ts_ms"), size_ms).alias("window_start"),
                       "seq", "ts_ms", "price", "quantity")
    zero = F.lit(0).cast(PRICE)
    out = t.groupBy("instrument_id", "window_start").agg(
        F.coalesce(F.expr("min_by(price, seq) FILTER (WHERE price <> 0)"), zero).alias("open"),
        F.greatest(F.max("price"), zero).alias("high"),
        F.least(F.min("price"), zero).alias("low"),
        F.max_by("price", "seq").alias("close"),
        F.sum("quantity").cast(VOLUME).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.min_by("ts_ms", "seq").alias("start_time"),
        F.max_by("ts_ms", "seq").alias("end_time"),
    )
    return out.select(*LEGACY_CANDLE_COLUMNS)
