"""Record keys of the logs: instrument id text, optionally followed by a window start."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.config import CANDLE_TOPIC, KIND_CANDLE, KIND_ROLLING, LOG_PARTITIONS, ROLLING_TOPIC


def instrument_key(instrument: Column) -> Column:
    """The instrument id as ASCII decimal text ('42', '-1')."""
    return instrument.cast("string").cast("binary")


def candle_key(instrument: Column, window_start: Column) -> Column:
    """Instrument id text followed by the window start as 8 big-endian bytes."""
    return F.concat(instrument_key(instrument), F.unhex(F.lpad(F.hex(window_start.cast("bigint")), 16, "0")))


def log_partition(instrument: Column, partitions: int = LOG_PARTITIONS) -> Column:
    """Partition of an instrument's records: id mod ``partitions`` (never negative)."""
    return F.pmod(instrument, F.lit(partitions)).cast("int")


def _decimal_text_to_int(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def kind_of_topic(topic: Column) -> Column:
    return (F.when(topic == CANDLE_TOPIC, F.lit(KIND_CANDLE))
            .when(topic == ROLLING_TOPIC, F.lit(KIND_ROLLING)))


def key_instrument(key: Column, kind: Column) -> Column:
    """Instrument id of a changelog key: the text before the 8 window bytes for candles, all of it otherwise."""
    candle_id = F.when(F.length(key) >= 8, key.substr(F.lit(1), F.length(key) - F.lit(8)))
    text = F.when(kind == KIND_CANDLE, candle_id).otherwise(key).cast("string")
    return _decimal_text_to_int(text)


def key_window_start(key: Column, kind: Column) -> Column:
    """Window start of a candle key (its last 8 bytes, big-endian signed); NULL for other kinds."""
    last8 = key.substr(F.length(key) - F.lit(7), F.lit(8))
    return F.when((kind == KIND_CANDLE) & (F.length(key) >= 8),
                  F.conv(F.hex(last8), 16, -10).cast("bigint"))
