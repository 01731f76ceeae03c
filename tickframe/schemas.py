"""Spark schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(18, 0)
VOLUME = T.DecimalType(28, 0)
PRICE_CHANGE = T.DecimalType(19, 2)
TURNOVER = T.DecimalType(38, 2)

TRADES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("instrument_id", T.IntegerType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("quantity", QUANTITY),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_ms", T.LongType()),
    T.StructField("body", T.StringType()),
])

INSTRUMENTS = T.StructType([
    T.StructField("instrument_id", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("listed_ms", T.LongType()),
])

LOG_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

FEED_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("connected_ms", T.LongType()),
    T.StructField("disconnected_ms", T.LongType()),
])

CANDLE_COLUMNS = ["instrument_id", "window_start", "window_end", "open", "high", "low", "close",
                  "volume", "trade_count", "start_time", "end_time"]

ROLLING_COLUMNS = ["instrument_id", "seq", "open", "high", "low", "close", "price_change",
                   "volume", "trade_count", "start_time", "end_time"]

TABLE_SCHEMAS = {
    "trades": TRADES,
    "order_requests": ORDER_REQUESTS,
    "instruments": INSTRUMENTS,
    "trade_log": LOG_RECORDS,
    "market_updates": LOG_RECORDS,
    "feed_sessions": FEED_SESSIONS,
}
