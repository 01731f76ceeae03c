"""Trailing 24-hour statistics.

The frame of trade ``t`` holds the same instrument's trades ``u`` with
``t.ts - span <= u.ts`` and ``(u.ts, u.seq) <= (t.ts, t.seq)``: closed at both
ends, later trades of the same millisecond left out.  Open is the frame's
first trade in ``(ts, seq)`` order, close is ``t`` itself, ``price_change`` is
close minus open, volume adds buys and sells alike.  The frame only moves
when a trade arrives, so an idle instrument keeps its last value.

``rolling_stats`` avoids a sliding ``rangeBetween`` (re-aggregated per row,
one task per instrument).  Time is cut into blocks of ``block_ms``, with
``span = k x block``.  The frame of a trade in block ``b`` is then

* a suffix of block ``b - k`` (trades at or after ``t.ts - span``),
* the whole blocks ``b - k + 1 .. b - 1``,
* a prefix of block ``b`` up to ``t``.

Every trade is copied once (one ``explode``, one read) into block ``b + k``
with its time shifted by the span, so the suffix and the prefix come from
two running windows over the same (instrument, block) partition, with no
join.  The whole blocks come from
a small table of block totals (instruments x blocks) with a range frame.
Partitions are one block of one instrument, so smaller blocks split a hot
instrument further.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe._workers import ship_by_value
from tickframe.config import DAY_MS, HOUR_MS
from tickframe.functions.keys import instrument_key, log_partition
from tickframe.functions.wire import listed_trade, rolling_value, trade_value
from tickframe.operators.dedup import dedup_trades
from tickframe.operators.scan import running_aggregate
from tickframe.schemas import PRICE, PRICE_CHANGE, ROLLING_COLUMNS, VOLUME

ship_by_value(__name__)


def _block_of(ts: str, block_ms: int):
    return F.expr(f"({ts} - pmod({ts}, {block_ms}L)) div {block_ms}L")


def rolling_stats(trades: DataFrame, span_ms: int = DAY_MS, block_ms: int = HOUR_MS,
                  deduplicated: bool = False) -> DataFrame:
    """For every trade, the statistics of the trailing ``span_ms`` frame ending at it."""
    if span_ms % block_ms:
        raise ValueError("block_ms must divide span_ms")
    k = span_ms // block_ms
    t = (trades if deduplicated else dedup_trades(trades)).select(
        "instrument_id", "seq", "ts_ms", "price", "quantity", _block_of("ts_ms", block_ms).alias("_blk"))

    roles = F.explode(F.array(
        F.struct(F.col("_blk").alias("b"), F.lit(0).alias("r"), F.col("ts_ms").alias("s")),
        F.struct((F.col("_blk") + F.lit(k)).alias("b"), F.lit(1).alias("r"),
                 (F.col("ts_ms") + F.lit(span_ms)).alias("s")))).alias("_c")
    both = t.select("instrument_id", "seq", "ts_ms", "price", "quantity", roles).select(
        "instrument_id", F.col("_c.b").alias("_blk"), F.col("_c.r").alias("_role"), F.col("_c.s").alias("_sort_ts"),
        "seq", "ts_ms", "price", "quantity")

    is_cur = F.col("_role") == 0
    c_price, c_qty, c_ts = (F.when(is_cur, F.col(c)) for c in ("price", "quantity", "ts_ms"))
    p_price, p_qty, p_ts = (F.when(~is_cur, F.col(c)) for c in ("price", "quantity", "ts_ms"))
    part = Window.partitionBy("instrument_id", "_blk")
    up = part.orderBy("_sort_ts", "_role", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = (part.orderBy(F.col("_sort_ts").desc(), F.col("_role").desc(), F.col("seq").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    framed = both.select(
        "instrument_id", "_blk", "_role", "seq", "ts_ms", "price",
        F.count(c_price).over(up).alias("p_cnt"), F.sum(c_qty).over(up).alias("p_vol"),
        F.max(c_price).over(up).alias("p_hi"), F.min(c_price).over(up).alias("p_lo"),
        F.first(c_price, ignorenulls=True).over(up).alias("p_open"),
        F.first(c_ts, ignorenulls=True).over(up).alias("p_start"),
        F.count(p_price).over(down).alias("s_cnt"), F.sum(p_qty).over(down).alias("s_vol"),
        F.max(p_price).over(down).alias("s_hi"), F.min(p_price).over(down).alias("s_lo"),
        F.last(p_price, ignorenulls=True).over(down).alias("s_open"),
        F.last(p_ts, ignorenulls=True).over(down).alias("s_start"),
    ).where(is_cur)

    if k > 1:
        blocks = t.groupBy("instrument_id", "_blk").agg(
            F.count(F.lit(1)).alias("b_cnt"), F.sum("quantity").alias("b_vol"),
            F.max("price").alias("b_hi"), F.min("price").alias("b_lo"),
            F.min_by("price", F.struct("ts_ms", "seq")).alias("b_open"), F.min("ts_ms").alias("b_start"))
        mid_w = Window.partitionBy("instrument_id").orderBy("_blk").rangeBetween(-(k - 1), -1)
        mid = blocks.select(
            "instrument_id", "_blk",
            F.sum("b_cnt").over(mid_w).alias("m_cnt"), F.sum("b_vol").over(mid_w).alias("m_vol"),
            F.max("b_hi").over(mid_w).alias("m_hi"), F.min("b_lo").over(mid_w).alias("m_lo"),
            F.first("b_open").over(mid_w).alias("m_open"), F.first("b_start").over(mid_w).alias("m_start"))
        framed = framed.join(mid, ["instrument_id", "_blk"], "left")
    else:
        framed = framed.select("*", *[F.lit(None).alias(c) for c in
                                      ("m_cnt", "m_vol", "m_hi", "m_lo", "m_open", "m_start")])

    zero = F.lit(0)
    open_ = F.coalesce("s_open", "m_open", "p_open")
    return framed.select(
        "instrument_id", "seq",
        open_.cast(PRICE).alias("open"),
        F.greatest("s_hi", "m_hi", "p_hi").cast(PRICE).alias("high"),
        F.least("s_lo", "m_lo", "p_lo").cast(PRICE).alias("low"),
        F.col("price").alias("close"),
        (F.col("price") - open_).cast(PRICE_CHANGE).alias("price_change"),
        (F.coalesce("s_vol", zero) + F.coalesce("m_vol", zero) + F.coalesce("p_vol", zero)).cast(VOLUME)
        .alias("volume"),
        (F.coalesce("s_cnt", zero) + F.coalesce("m_cnt", zero) + F.col("p_cnt")).cast("bigint")
        .alias("trade_count"),
        F.coalesce("s_start", "m_start", "p_start").alias("start_time"),
        F.col("ts_ms").alias("end_time"),
    )


def _snapshot_frame(trades: DataFrame, span_ms: int, deduplicated: bool = False) -> DataFrame:
    """Deduplicated trades inside each instrument's current frame, with the anchor's seq.

    The anchor (largest ``(ts, seq)``) per instrument is a small aggregate;
    the join keeps only the last ``span_ms`` of each instrument before the
    deduplicating exchange, so the shuffle is bounded by one frame.
    """
    anchors = trades.groupBy("instrument_id").agg(F.max(F.struct("ts_ms", "seq")).alias("_a"))
    anchors = anchors.select("instrument_id", F.col("_a.ts_ms").alias("_a_ts"), F.col("_a.seq").alias("_a_seq"))
    inside = ((F.col("ts_ms") >= F.col("_a_ts") - F.lit(span_ms))
              & ((F.col("ts_ms") < F.col("_a_ts"))
                 | ((F.col("ts_ms") == F.col("_a_ts")) & (F.col("seq") <= F.col("_a_seq")))))
    frame = trades.join(anchors, "instrument_id").where(inside)
    return frame if deduplicated else frame.dropDuplicates(["seq"])


def _snapshot_measures() -> list:
    order = F.struct("ts_ms", "seq")
    return [
        F.max("_a_seq").alias("seq"),
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("quantity").cast(VOLUME).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.min("ts_ms").alias("start_time"),
        F.max("ts_ms").alias("end_time"),
    ]


def rolling_snapshot(trades: DataFrame, span_ms: int = DAY_MS, deduplicated: bool = False) -> DataFrame:
    """Current statistics per instrument, anchored at its last trade in ``(ts, seq)`` order."""
    agg = _snapshot_frame(trades, span_ms, deduplicated).groupBy("instrument_id").agg(*_snapshot_measures())
    return agg.withColumn("price_change", (F.col("close") - F.col("open")).cast(PRICE_CHANGE)).select(
        *ROLLING_COLUMNS)




def rolling_snapshot_with_trades(trades: DataFrame, span_ms: int = DAY_MS) -> DataFrame:
    """``rolling_snapshot`` plus the frame's trades ordered by ``(ts, seq)``.

    The list is the published record's content and is as long as one
    instrument's frame; it is built only after the frame filter.
    """
    frame = _snapshot_frame(trades, span_ms)
    agg = frame.groupBy("instrument_id").agg(
        *_snapshot_measures(),
        F.sort_array(F.collect_list(F.struct("ts_ms", "seq", "side", "price", "quantity"))).alias("_list"))
    listed = F.transform("_list", lambda x: F.struct(x["seq"].alias("seq"), x["ts_ms"].alias("ts_ms"),
                                                     x["side"].alias("side"), x["price"].alias("price"),
                                                     x["quantity"].alias("quantity")))
    return agg.select(*[c for c in ROLLING_COLUMNS if c != "price_change"],
                      (F.col("close") - F.col("open")).cast(PRICE_CHANGE).alias("price_change"),
                      listed.alias("trades")).select(*ROLLING_COLUMNS, "trades")


def rolling_records_with_trades(trades: DataFrame, span_ms: int = DAY_MS) -> DataFrame:
    """Each instrument's current statistics as a changelog record that lists the frame's trades by ``(ts, seq)``.

    Trades are encoded before they are gathered, so only the joining of the
    bytes is left to the task that holds an instrument's list.
    """
    frame = _snapshot_frame(trades, span_ms).withColumn("_trade", trade_value())
    entry = F.struct("ts_ms", "seq", listed_trade("_trade").alias("entry"))
    agg = frame.groupBy("instrument_id").agg(*_snapshot_measures(), F.sort_array(F.collect_list(entry)).alias("_list"))
    agg = agg.withColumn("price_change", F.col("close") - F.col("open")).withColumn("_listed", F.array_join("_list.entry", ""))
    return agg.select("instrument_id", instrument_key(F.col("instrument_id")).alias("key"), rolling_value("_listed").alias("value"),
                      log_partition(F.col("instrument_id")).alias("partition"), F.timestamp_millis("end_time").alias("timestamp"))


def running_extremes(trades: DataFrame) -> DataFrame:
    """All-time high and low per instrument as of each trade, in arrival order."""
    out = running_aggregate(trades, "instrument_id", "seq",
                            [("all_time_high", "max", "price"), ("all_time_low", "min", "price")],
                            inclusive=True, dedup=True)
    return out.select("seq", "instrument_id", "all_time_high", "all_time_low")


THROTTLED_ROLLING_COLUMNS = ["instrument_id", "emit_second", "seq", "open", "high", "low", "close",
                             "price_change", "volume", "trade_count", "start_time", "end_time"]


def throttled_rolling_updates(stats: DataFrame) -> DataFrame:
    """The statistics changelog as committed once per second: last update per instrument and second."""
    s = stats.withColumn("emit_second", F.col("end_time") - F.pmod(F.col("end_time"), F.lit(1000)))
    cols = [c for c in ROLLING_COLUMNS if c != "instrument_id"]
    latest = (s.groupBy("instrument_id", "emit_second")
              .agg(F.max_by(F.struct(*cols), F.struct("end_time", "seq")).alias("_r")))
    return latest.select("instrument_id", "emit_second", *[F.col(f"_r.{c}").alias(c) for c in cols]).select(
        *THROTTLED_ROLLING_COLUMNS)


# ---------------------------------------------------------------------------
# Legacy replay
# ---------------------------------------------------------------------------

_LEGACY_OUT = T.StructType([
    T.StructField("instrument_id", T.IntegerType()), T.StructField("seq", T.LongType()),
    T.StructField("open_c", T.LongType()), T.StructField("high_c", T.LongType()),
    T.StructField("low_c", T.LongType()), T.StructField("close_c", T.LongType()),
    T.StructField("volume", VOLUME), T.StructField("trade_count", T.LongType()),
    T.StructField("start_time", T.LongType()), T.StructField("end_time", T.LongType()),
])


def _legacy_fold(span_ms: int):
    import pyarrow as pa
    from array import array

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(_LEGACY_OUT)
        current, frame, first, volume, count, high, low = None, [array("q") for _ in range(3)], 0, 0, 0, 0, 0
        for batch in batches:
            cols = batch.to_pydict()
            out = {f.name: [] for f in _LEGACY_OUT.fields}
            for inst, seq, ts, cents, qty in zip(cols["instrument_id"], cols["seq"], cols["ts_ms"],
                                                 cols["price_c"], cols["quantity_c"]):
                if inst != current:
                    current, frame, first, volume, count, high, low = inst, [array("q") for _ in range(3)], 0, 0, 0, 0, 0
                times, prices, quantities = frame
                times.append(ts)
                prices.append(cents)
                quantities.append(qty)
                volume += qty
                count += 1
                if times[first] < ts - span_ms:
                    volume -= quantities[first]
                    count -= 1
                    first += 1
                    if first > 10_000 and first > count:
                        frame = times, prices, quantities = [column[first:] for column in frame]
                        first = 0
                high, low = max(high, cents), min(low, cents)
                out["instrument_id"].append(inst)
                out["seq"].append(seq)
                out["open_c"].append(prices[first])
                out["high_c"].append(high)
                out["low_c"].append(low)
                out["close_c"].append(cents)
                out["volume"].append(Decimal(volume))
                out["trade_count"].append(count)
                out["start_time"].append(times[first])
                out["end_time"].append(ts)
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in schema], schema=schema)

    return run


def legacy_rolling_replay(trades: DataFrame, span_ms: int = DAY_MS, deduplicated: bool = False) -> DataFrame:
    """The older service's per-trade 24-hour records, for reconciliation.

    That service evicted at most one expired trade per arrival and never
    reset high and low (both start at 0).  The eviction pointer depends on
    every earlier step, so this is a sequential fold per instrument: Spark
    hash-partitions by instrument and sorts by ``seq``, and ``mapInArrow``
    streams each sorted partition through the fold batch by batch.  The listed
    trades are kept as packed integers, 24 bytes each.
    """
    t = (trades if deduplicated else dedup_trades(trades)).select(
        "instrument_id", "seq", "ts_ms", (F.col("price") * 100).cast("bigint").alias("price_c"),
        F.col("quantity").cast("bigint").alias("quantity_c"))
    folded = (t.repartition("instrument_id").sortWithinPartitions("instrument_id", "seq")
              .mapInArrow(_legacy_fold(span_ms), _LEGACY_OUT))

    def price(c):
        return (F.col(c).cast("decimal(20,0)") / F.lit(100)).cast(PRICE)

    return folded.select(
        "instrument_id", "seq", price("open_c").alias("open"), price("high_c").alias("high"),
        price("low_c").alias("low"), price("close_c").alias("close"),
        ((F.col("close_c") - F.col("open_c")).cast("decimal(20,0)") / F.lit(100)).cast(PRICE_CHANGE)
        .alias("price_change"),
        "volume", "trade_count", "start_time", "end_time")
