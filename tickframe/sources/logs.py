"""The Kafka-shaped logs: decoding, replay, tailing and appending.

A log table has the columns of a Kafka source (key, value, topic, partition,
offset, timestamp).  The tested transport is Parquet files in that shape;
the same functions apply to ``spark.read.format("kafka")`` where its
connector is installed.  Copies of a record (a segment read twice) share
topic, partition and offset and are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.config import TRADE_TOPIC
from tickframe.functions.decimals import add_wire_decimal
from tickframe.functions.keys import instrument_key, key_instrument, key_window_start, kind_of_topic
from tickframe.functions.wire import decode_market_records, decode_records
from tickframe.operators.dedup import dedup_records
from tickframe.operators.scan import running_aggregate
from tickframe.schemas import PRICE, PRICE_CHANGE, QUANTITY, VOLUME

TRADE_RECORD_COLUMNS = ["topic", "partition", "offset", "ts_ms", "order_id", "instrument_id", "side", "price",
                        "quantity", "error"]


def _decoded_trades(log: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Every distinct trade record with raw members, exact values and ``error``; value kept."""
    raw = decode_records((dedup_records(log) if deduplicate else log).select("topic", "partition", "offset", "key", "value", "timestamp"),
                         "trade")
    raw = add_wire_decimal(raw, "price_unscaled", "price_scale", "_price", 18, 2)
    raw = add_wire_decimal(raw, "quantity_unscaled", "quantity_scale", "_quantity", 18, 0)
    error = F.coalesce(F.col("wire_error"),
                       F.when(F.col("_price").isNull() | F.col("_quantity").isNull(), F.lit("bad_decimal")))
    return raw.withColumn("error", error)


def decode_trade_records(log: DataFrame, *keep: str, deduplicate: bool = True) -> DataFrame:
    """Trade log records as typed trade columns; undecodable records flagged in ``error``.

    ``keep`` names columns of the log (value, timestamp) to carry along.

    error is 'null_value', 'undecodable' (malformed bytes, wrong wire type,
    side other than BUY/SELL) or 'bad_decimal' (price not exactly
    decimal(18,2) or quantity not exactly decimal(18,0)); decoded columns are
    NULL when it is set.
    """
    d = _decoded_trades(log, deduplicate)
    ok = F.col("error").isNull()
    return d.select(
        "topic", "partition", "offset",
        F.when(ok, F.col("ts_ms")).alias("ts_ms"), F.when(ok, F.col("order_id")).alias("order_id"),
        F.when(ok, F.col("instrument_id")).alias("instrument_id"),
        F.when(ok, F.when(F.col("side_code") == 1, F.lit("SELL")).otherwise(F.lit("BUY"))).alias("side"),
        F.when(ok, F.col("_price")).alias("price"), F.when(ok, F.col("_quantity")).alias("quantity"),
        "error", *keep)


def scan_trade_log(decoded: DataFrame) -> DataFrame:
    """Trade rows of the well-formed records, ``seq`` = offset (arrival order within a partition)."""
    return decoded.where(F.col("error").isNull()).select(
        "partition", F.col("offset").alias("seq"), "ts_ms", "order_id", "instrument_id", "side", "price",
        "quantity")


def trade_stream(log: DataFrame) -> DataFrame:
    """The trades of a streaming trade log, from Parquet segments or ``readStream.format("kafka")``, as the trade streams take them.

    ``seq`` is the offset.  Copies of a record stay, since the trade streams leave
    them out themselves, and records that cannot be read are skipped.
    """
    return scan_trade_log(decode_trade_records(log, deduplicate=False)).drop("partition")


def skipped_records(decoded: DataFrame) -> DataFrame:
    """Side output of a scan: how many records were skipped, per error."""
    return decoded.where(F.col("error").isNotNull()).groupBy("error").agg(F.count(F.lit(1)).alias("records"))


def rekey_by_instrument(log: DataFrame) -> DataFrame:
    """Records keyed by the instrument in their payload instead of their incoming key."""
    d = _decoded_trades(log).where(F.col("error").isNull())
    return d.select(instrument_key(F.col("instrument_id")).alias("key"), "value", "topic", "partition", "offset",
                    "timestamp")


def wire_decimals(log: DataFrame) -> DataFrame:
    """Price and quantity members of trade records under both decimal conventions."""
    d = _decoded_trades(log).where(F.col("wire_error").isNull())
    d = add_wire_decimal(d, "price_unscaled", None, "price_whole", 18, 2)
    return d.select("topic", "partition", "offset", "price_unscaled", "price_scale",
                    F.col("_price").alias("price"), "price_whole", F.col("_quantity").alias("quantity"),
                    (F.col("_price").isNotNull() & F.col("price_whole").isNotNull()
                     & F.col("_quantity").isNotNull()).alias("fits"))


MARKET_DECODE_COLUMNS = ["topic", "partition", "offset", "kind", "instrument_id", "window_start", "open", "high",
                         "low", "close", "price_change", "volume", "trade_count", "start_time", "end_time",
                         "n_trades", "error"]

_MARKET_DECIMALS = [("open", PRICE), ("high", PRICE), ("low", PRICE), ("close", PRICE),
                    ("price_change", PRICE_CHANGE), ("volume", VOLUME)]


def decode_market_updates_full(updates: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Changelog records decoded, keeping raw decimal members, key and value for later views."""
    recs = dedup_records(updates) if deduplicate else updates
    recs = recs.select("topic", "partition", "offset", "key", "value", "timestamp",
                       kind_of_topic(F.col("topic")).alias("kind"))
    raw = decode_market_records(recs)
    for name, dtype in _MARKET_DECIMALS:
        raw = add_wire_decimal(raw, f"{name}_unscaled", f"{name}_scale", f"_{name}", dtype.precision, dtype.scale)
    is_rolling = F.col("kind") == "rolling"
    bad = (F.col("_open").isNull() | F.col("_high").isNull() | F.col("_low").isNull() | F.col("_close").isNull()
           | F.col("_volume").isNull() | (is_rolling & F.col("_price_change").isNull()))
    error = F.coalesce(F.col("wire_error"), F.when(bad, F.lit("bad_decimal")))
    return raw.withColumn("error", error).withColumn(
        "key_instrument", key_instrument(F.col("key"), F.col("kind"))).withColumn(
        "key_window_start", key_window_start(F.col("key"), F.col("kind")))


def market_columns(full: DataFrame) -> DataFrame:
    ok = F.col("error").isNull()
    is_rolling = F.col("kind") == "rolling"
    return full.select(
        "topic", "partition", "offset", "kind", F.col("key_instrument").alias("instrument_id"),
        F.col("key_window_start").alias("window_start"),
        *[F.when(ok, F.col(f"_{n}")).alias(n) for n in ("open", "high", "low", "close")],
        F.when(ok & is_rolling, F.col("_price_change")).alias("price_change"),
        F.when(ok, F.col("_volume")).alias("volume"),
        F.when(ok, F.col("count").cast("bigint")).alias("trade_count"),
        F.when(ok, F.col("start_time")).alias("start_time"), F.when(ok, F.col("end_time")).alias("end_time"),
        F.when(ok & is_rolling, F.size("trades")).alias("n_trades"),
        "error")


def decode_market_updates(updates: DataFrame) -> DataFrame:
    """Candle and 24-hour statistics records as typed columns, with decoded keys and ``error``."""
    return market_columns(decode_market_updates_full(updates)).select(*MARKET_DECODE_COLUMNS)


def rolling_tickers(updates: DataFrame) -> DataFrame:
    """One row per trade listed inside a well-formed 24-hour statistics record."""
    full = decode_market_updates_full(updates).where((F.col("kind") == "rolling") & F.col("error").isNull())
    listed = full.select("topic", "partition", "offset", F.posexplode("trades").alias("position", "t"))
    flat = listed.select("topic", "partition", "offset", F.col("position").cast("int").alias("position"),
                         F.col("t.ts_ms").alias("ts_ms"), F.col("t.instrument_id").alias("instrument_id"),
                         F.when(F.col("t.side_code") == 1, F.lit("SELL")).otherwise(F.lit("BUY")).alias("side"),
                         F.col("t.price_unscaled").alias("pu"), F.col("t.price_scale").alias("ps"),
                         F.col("t.quantity_unscaled").alias("qu"), F.col("t.quantity_scale").alias("qs"))
    flat = add_wire_decimal(flat, "pu", "ps", "price", 18, 2)
    flat = add_wire_decimal(flat, "qu", "qs", "quantity", 18, 0)
    return flat.select("topic", "partition", "offset", "position", "ts_ms", "instrument_id", "side",
                       F.col("price").cast(PRICE).alias("price"), F.col("quantity").cast(QUANTITY).alias("quantity"))


TAIL_COLUMNS = ["topic", "partition", "offset", "kind", "instrument_id", "window_start", "value"]


def changelog_tail(updates: DataFrame, start_ms: int) -> DataFrame:
    """Records at or after each partition's start point: its first offset stamped at or after ``start_ms``.

    Keys are decoded, values copied as bytes (NULL included).  On a Kafka
    source the same start points are ``startingOffsets`` per partition.
    """
    start_ts = F.timestamp_millis(F.lit(start_ms))
    starts = (updates.where(F.col("timestamp") >= start_ts).groupBy("topic", "partition")
              .agg(F.min("offset").alias("_start")))
    tail = updates.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("_start"))
    tail = dedup_records(tail)
    kind = kind_of_topic(F.col("topic"))
    return tail.select("topic", "partition", "offset", kind.alias("kind"),
                       key_instrument(F.col("key"), kind).alias("instrument_id"),
                       key_window_start(F.col("key"), kind).alias("window_start"), "value")


def next_offsets(log: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    """Per partition of ``topic``: the first free offset (largest existing offset + 1)."""
    return (log.where(F.col("topic") == topic).groupBy("partition")
            .agg((F.max("offset") + F.lit(1)).alias("next_offset")))


def with_offsets(records: DataFrame, starts: DataFrame, order: str, cut_by: str | None = None) -> DataFrame:
    """``records`` with consecutive offsets in each ``partition``, along ``order``, which must be unique there.

    ``starts(partition, next_offset)`` has each partition's first free offset (0 where it has no row).
    ``cut_by`` is as in ``running_aggregate``.
    """
    numbered = running_aggregate(records.withColumn("_one", F.lit(1)), "partition", order, [("_n", "count", "_one")], cut_by=cut_by)
    return numbered.join(starts, "partition", "left").select(
        *records.columns, (F.coalesce("next_offset", F.lit(0)) + F.col("_n") - F.lit(1)).alias("offset"))
