"""Price series without holes, and how they move together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.config import HOUR_MS, MINUTE_MS
from tickframe.operators.candles import candles
from tickframe.schemas import CANDLE_COLUMNS, VOLUME

# Windows made from one row at a time; longer gaps are cut into stretches of as many.
STRETCH = 1000


def carried_forward(rows: DataFrame, size_ms: int, until: Column | None = None) -> DataFrame:
    """``rows`` (one per instrument and ``window_start``), repeated for the empty windows after them.

    ``window`` is the window that a copy stands for.  An instrument's last row
    is repeated up to the window ``until``, or not at all without it.
    """
    def ms(value: int) -> Column:
        return F.lit(value).cast("bigint")

    following = F.lead("window_start").over(Window.partitionBy("instrument_id").orderBy("window_start"))
    rows = rows.withColumn("_last", F.coalesce(following - ms(size_ms), F.col("window_start") if until is None else until))
    rows = rows.withColumn("_from", F.explode(F.sequence("window_start", "_last", ms(STRETCH * size_ms))))
    upto = F.least(F.col("_from") + ms((STRETCH - 1) * size_ms), "_last")
    return rows.withColumn("window", F.explode(F.sequence("_from", upto, ms(size_ms)))).drop("_from", "_last")


def candles_with_gaps(trades: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Candles for every window from an instrument's first to its last; empty ones carry the last close."""
    rows = carried_forward(candles(trades, size_ms), size_ms)
    traded = F.col("window") == F.col("window_start")
    values = {c: F.when(traded, F.col(c)).otherwise(F.col("close")) for c in ("open", "high", "low")}
    values |= {"window_start": F.col("window"), "window_end": F.col("window") + size_ms,
               "volume": F.when(traded, F.col("volume")).otherwise(0).cast(VOLUME), "trade_count": F.when(traded, F.col("trade_count")).otherwise(0)}
    values |= {c: F.when(traded, F.col(c)) for c in ("start_time", "end_time")}
    return rows.select(*[values.get(c, F.col(c)).alias(c) for c in CANDLE_COLUMNS])


def return_correlation(trades: DataFrame, size_ms: int = HOUR_MS) -> DataFrame:
    """Pearson correlation of the hourly returns of every two instruments, over the hours that both have.

    Windows without a positive close carry the price before them, up to the
    latest window of any instrument.  The join is on the window: its rows are
    windows times pairs of instruments, however many trades there are, and they
    are summed before the shuffle.
    """
    priced = candles(trades, size_ms).where("close > 0").select("instrument_id", "window_start", (F.col("close") * 100).cast("double").alias("price"))
    before = F.lag("price").over(Window.partitionBy("instrument_id").orderBy("window_start"))
    priced = priced.withColumn("change", F.col("price") / before - 1)
    latest = priced.agg(F.max("window_start")).scalar()
    change = F.when(F.col("window") == F.col("window_start"), F.col("change")).otherwise(0.0)
    returns = carried_forward(priced, size_ms, latest).select("window", "instrument_id", change.alias("change")).where("change is not null")
    pairs = returns.toDF("window", "instrument_a", "a").join(returns.toDF("window", "instrument_b", "b"), "window").where("instrument_a < instrument_b")
    sums = pairs.groupBy("instrument_a", "instrument_b").agg(
        F.count("*").alias("hours"), F.covar_pop("a", "b").alias("together"), F.stddev_pop("a").alias("spread_a"), F.stddev_pop("b").alias("spread_b"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("both_move")).where("hours >= 2")
    correlation = F.when(F.col("both_move"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("together", F.col("spread_a") * F.col("spread_b")))))
    return sums.select("instrument_a", "instrument_b", "hours", correlation.alias("correlation"))
