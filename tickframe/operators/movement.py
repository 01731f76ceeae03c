"""How trading moves prices: buying against selling, realized volatility, and trades far off the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.config import DAY_MS, MINUTE_MS
from tickframe.operators.candles import candles, window_start
from tickframe.operators.dedup import dedup_trades
from tickframe.operators.scan import running_aggregate
from tickframe.schemas import VOLUME

# Trades of one instrument that a task compares with their neighbours at a time.
BLOCK_ROWS = 1 << 14


def order_flow(trades: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Bought and sold volume per candle, and each instrument's balance of both since its first trade.

    The balance runs over windows, not trades, so a busy instrument sorts no more rows than it has candles.
    """
    def volume(side: str):
        return F.sum(F.when(F.col("side") == side, F.col("quantity")).otherwise(0)).cast(VOLUME)

    windows = dedup_trades(trades).groupBy("instrument_id", window_start(F.col("ts_ms"), size_ms).alias("window_start")).agg(
        volume("BUY").alias("buy_volume"), volume("SELL").alias("sell_volume"),
        F.count_if(F.col("side") == "BUY").alias("buy_trades"), F.count_if(F.col("side") == "SELL").alias("sell_trades"))
    so_far = Window.partitionBy("instrument_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return windows.withColumn("cumulative_delta", F.sum(F.col("buy_volume") - F.col("sell_volume")).over(so_far).cast(VOLUME))


def realized_volatility(trades: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Root of the summed squared log returns per instrument and UTC day, from one candle with a positive close to the next."""
    closes = candles(trades, size_ms).where("close > 0").select("instrument_id", "window_start", F.col("close").cast("double").alias("close"))
    before = F.lag("close").over(Window.partitionBy("instrument_id").orderBy("window_start"))
    returns = closes.withColumn("change", F.log(F.col("close") / before)).where("change is not null")
    return returns.groupBy("instrument_id", window_start(F.col("window_start"), DAY_MS).alias("day_start")).agg(
        F.count("*").alias("returns"), F.sqrt(F.sum(F.col("change") * F.col("change"))).alias("volatility"))


def trade_outliers(trades: DataFrame, neighbours: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Trades priced more than 20 % off the median of the ``neighbours`` trades before and after them in time.

    Trades are numbered per instrument and compared in blocks of ``block_rows``, which also get
    the nearest trades of the blocks beside them, so a busy instrument is spread over many tasks.
    """
    placed = dedup_trades(trades).select("seq", "instrument_id", "ts_ms", "price", F.struct("ts_ms", "seq").alias("_at"))
    placed = running_aggregate(placed, "instrument_id", "_at", [("_number", "count", "seq")], cut_by="ts_ms")
    own = F.expr(f"_number div {block_rows}")
    blocks = F.array_distinct(F.array(own, F.expr(f"(_number - {neighbours}) div {block_rows}"), F.expr(f"(_number + {neighbours}) div {block_rows}")))
    placed = placed.withColumn("_own", own).withColumn("_block", F.explode(blocks))
    near = Window.partitionBy("instrument_id", "_block").orderBy("_number")
    around = F.array_sort(F.concat(F.collect_list("price").over(near.rowsBetween(-neighbours, -1)), F.collect_list("price").over(near.rowsBetween(1, neighbours))))
    judged = placed.withColumn("_around", around).where("_own = _block")
    # Without neighbours there is no median, and nothing to stand out from.
    middle = F.expr("(get(_around, cast((size(_around) - 1) div 2 as int)) + get(_around, cast(size(_around) div 2 as int))) * 0.5")
    judged = judged.withColumn("median_price", middle.cast("decimal(19,3)"))
    return judged.where(F.abs(F.col("price") - F.col("median_price")) * 5 > F.abs("median_price")).select(
        "seq", "instrument_id", "ts_ms", "price", "median_price")
