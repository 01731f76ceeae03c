"""Reference SQL of the batch jobs, for checking them with DuckDB.

Each statement reads the input tables as views under their own names and
states the result of one job by brute force (self-joins instead of frames),
so it shares no plan with the Spark code.  Times stay epoch milliseconds and
decimals keep the jobs' types.
"""

_TRADES = "(SELECT DISTINCT ON (seq) * FROM trades)"


def _candles_sql(size_ms: int) -> str:
    ws = f"ts_ms - ((ts_ms % {size_ms}) + {size_ms}) % {size_ms}"
    return f"""
SELECT instrument_id, ws AS window_start, ws + {size_ms} AS window_end,
       arg_min(price, seq) AS open, max(price) AS high, min(price) AS low, arg_max(price, seq) AS close,
       CAST(sum(quantity) AS DECIMAL(28,0)) AS volume, count(*) AS trade_count,
       arg_min(ts_ms, seq) AS start_time, arg_max(ts_ms, seq) AS end_time
FROM (SELECT *, {ws} AS ws FROM {_TRADES})
GROUP BY instrument_id, ws
"""


ONE_MINUTE_CANDLES_SQL = _candles_sql(60_000)
HOURLY_CANDLES_SQL = _candles_sql(3_600_000)
DAILY_CANDLES_SQL = _candles_sql(86_400_000)

CANDLE_REVISIONS_SQL = f"""
WITH t AS (SELECT *, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS ws FROM {_TRADES})
SELECT a.seq, a.instrument_id, a.ws AS window_start, arg_min(b.price, b.seq) AS open, max(b.price) AS high,
       min(b.price) AS low, a.price AS close, CAST(sum(b.quantity) AS DECIMAL(28,0)) AS volume,
       count(*) AS trade_count, arg_min(b.ts_ms, b.seq) AS start_time, a.ts_ms AS end_time
FROM t a JOIN t b ON a.instrument_id = b.instrument_id AND a.ws = b.ws AND b.seq <= a.seq
GROUP BY a.seq, a.instrument_id, a.ws, a.price, a.ts_ms
"""

TURNOVER_VWAP_SQL = f"""
WITH c AS (
  SELECT instrument_id, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS window_start,
         CAST(sum(price * quantity) AS DECIMAL(38,2)) AS turnover, CAST(sum(quantity) AS DECIMAL(28,0)) AS volume
  FROM {_TRADES} GROUP BY 1, 2),
q AS (
  SELECT *, abs(CAST(turnover * 100 AS HUGEINT)) AS a, abs(CAST(volume AS HUGEINT)) AS b FROM c),
r AS (SELECT *, CASE WHEN b = 0 THEN NULL ELSE a // b END AS quo FROM q)
SELECT instrument_id, window_start, turnover, volume,
       CASE WHEN b = 0 THEN NULL ELSE CAST(
         (CASE WHEN (turnover < 0) <> (volume < 0) THEN -1 ELSE 1 END)
         * (quo + CASE WHEN 2 * (a - quo * b) > b OR (2 * (a - quo * b) = b AND quo % 2 = 1) THEN 1 ELSE 0 END)
         AS DECIMAL(38,0)) / 100 END::DECIMAL(18,2) AS vwap
FROM r
"""

_CLOCKED = f"""(SELECT *, max(ts_ms) OVER (PARTITION BY instrument_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms FROM {_TRADES})"""
_LATE_FLAG = "coalesce(clock_ms >= ts_ms - ((ts_ms % 60000) + 60000) % 60000 + 60000, false)"

LATE_TRADES_SQL = f"""
SELECT seq, instrument_id, ts_ms, clock_ms, {_LATE_FLAG} AS late FROM {_CLOCKED}
"""

LATE_TRADE_SUMMARY_SQL = f"""
SELECT instrument_id, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS day_start, count(*) AS late_trades,
       CAST(sum(quantity) AS DECIMAL(28,0)) AS late_volume, max(clock_ms - ts_ms) AS max_lateness_ms
FROM {_CLOCKED} WHERE {_LATE_FLAG} GROUP BY 1, 2
"""

OUT_OF_ORDER_TRADES_SQL = f"""
SELECT seq, instrument_id, ts_ms, clock_ms - ts_ms AS behind_ms FROM {_CLOCKED} WHERE clock_ms > ts_ms
"""

TRADE_DEDUP_SQL = f"SELECT seq, ts_ms, order_id, instrument_id, side, price, quantity FROM {_TRADES}"

RUNNING_EXTREMES_SQL = f"""
SELECT seq, instrument_id, max(price) OVER w AS all_time_high, min(price) OVER w AS all_time_low
FROM {_TRADES}
WINDOW w AS (PARTITION BY instrument_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROLLING_STATS_SQL = f"""
WITH t AS {_TRADES}
SELECT a.instrument_id, a.seq, arg_min(b.price, (b.ts_ms, b.seq)) AS open, max(b.price) AS high,
       min(b.price) AS low, a.price AS close,
       CAST(a.price - arg_min(b.price, (b.ts_ms, b.seq)) AS DECIMAL(19,2)) AS price_change,
       CAST(sum(b.quantity) AS DECIMAL(28,0)) AS volume, count(*) AS trade_count,
       min(b.ts_ms) AS start_time, a.ts_ms AS end_time
FROM t a JOIN t b ON a.instrument_id = b.instrument_id AND b.ts_ms >= a.ts_ms - 86400000
  AND (b.ts_ms < a.ts_ms OR (b.ts_ms = a.ts_ms AND b.seq <= a.seq))
GROUP BY a.instrument_id, a.seq, a.price, a.ts_ms
"""

ROLLING_SNAPSHOT_SQL = f"""
WITH r AS ({ROLLING_STATS_SQL})
SELECT r.* FROM r JOIN (SELECT instrument_id, arg_max(seq, (ts_ms, seq)) AS seq FROM {_TRADES} GROUP BY 1) last
  USING (instrument_id, seq)
"""

THROTTLED_ROLLING_UPDATES_SQL = f"""
WITH r AS ({ROLLING_STATS_SQL})
SELECT instrument_id, end_time - ((end_time % 1000) + 1000) % 1000 AS emit_second,
       arg_max(seq, (end_time, seq)) AS seq, arg_max(open, (end_time, seq)) AS open,
       arg_max(high, (end_time, seq)) AS high, arg_max(low, (end_time, seq)) AS low,
       arg_max(close, (end_time, seq)) AS close, arg_max(price_change, (end_time, seq)) AS price_change,
       arg_max(volume, (end_time, seq)) AS volume, arg_max(trade_count, (end_time, seq)) AS trade_count,
       arg_max(start_time, (end_time, seq)) AS start_time, max(end_time) AS end_time
FROM r GROUP BY 1, 2
"""

_ON_TIME = f"(SELECT * FROM {_CLOCKED} WHERE NOT {_LATE_FLAG})"

LEGACY_CANDLES_SQL = f"""
SELECT instrument_id, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS window_start,
       coalesce(arg_min(price, seq) FILTER (WHERE price <> 0), 0)::DECIMAL(18,2) AS open,
       greatest(max(price), 0)::DECIMAL(18,2) AS high, least(min(price), 0)::DECIMAL(18,2) AS low,
       arg_max(price, seq) AS close, CAST(sum(quantity) AS DECIMAL(28,0)) AS volume, count(*) AS trade_count,
       arg_min(ts_ms, seq) AS start_time, arg_max(ts_ms, seq) AS end_time
FROM {_ON_TIME} GROUP BY 1, 2
"""

THROTTLED_CANDLE_UPDATES_SQL = f"""
WITH t AS (SELECT *, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS ws FROM {_ON_TIME}),
rev AS (
  SELECT a.seq, a.instrument_id, a.ws, arg_min(b.price, b.seq) AS open, max(b.price) AS high, min(b.price) AS low,
         a.price AS close, CAST(sum(b.quantity) AS DECIMAL(28,0)) AS volume, count(*) AS trade_count,
         arg_min(b.ts_ms, b.seq) AS start_time, a.ts_ms AS end_time
  FROM t a JOIN t b ON a.instrument_id = b.instrument_id AND a.ws = b.ws AND b.seq <= a.seq
  GROUP BY a.seq, a.instrument_id, a.ws, a.price, a.ts_ms)
SELECT instrument_id, ws AS window_start, end_time - ((end_time % 1000) + 1000) % 1000 AS emit_second,
       max(seq) AS seq, arg_max(open, seq) AS open, arg_max(high, seq) AS high, arg_max(low, seq) AS low,
       arg_max(close, seq) AS close, arg_max(volume, seq) AS volume, arg_max(trade_count, seq) AS trade_count,
       arg_max(start_time, seq) AS start_time, arg_max(end_time, seq) AS end_time
FROM rev GROUP BY 1, 2, 3
"""

LATEST_STATE_SQL = """
SELECT topic, key, partition, "offset", value, timezone('UTC', "timestamp") AS "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC) AS rn FROM market_updates)
WHERE rn = 1 AND value IS NOT NULL
"""

COALESCE_UPDATES_SQL = """
SELECT topic, key, second, "offset", value
FROM (SELECT *, timezone('UTC', date_trunc('second', "timestamp")) AS second,
             row_number() OVER (PARTITION BY topic, key, date_trunc('second', "timestamp")
                                ORDER BY "offset" DESC) AS rn
      FROM market_updates)
WHERE rn = 1
"""

TRAFFIC_AUDIT_SQL = """
WITH u AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, value
  FROM (SELECT * FROM trade_log UNION ALL SELECT * FROM market_updates))
SELECT topic, key, count(*) AS records, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS total_bytes,
       max(coalesce(octet_length(value), 0)) AS max_bytes, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM u GROUP BY topic, key
"""

DECIMAL_TO_WIRE_SQL = f"""
SELECT seq, CAST(price * 100 AS BIGINT) AS price_unscaled, 2 AS price_scale,
       CAST(quantity AS BIGINT) AS quantity_unscaled, 0 AS quantity_scale,
       CASE WHEN price = floor(price) THEN CAST(price AS BIGINT) END AS whole_price_unscaled
FROM {_TRADES}
"""

ORDER_FLOW_SQL = f"""
WITH w AS (
  SELECT instrument_id, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS window_start,
         sum(CASE WHEN side = 'BUY' THEN quantity ELSE 0 END) AS buy_volume, sum(CASE WHEN side = 'SELL' THEN quantity ELSE 0 END) AS sell_volume,
         count(*) FILTER (side = 'BUY') AS buy_trades, count(*) FILTER (side = 'SELL') AS sell_trades
  FROM {_TRADES} GROUP BY ALL)
SELECT a.instrument_id, a.window_start, CAST(a.buy_volume AS DECIMAL(28,0)) AS buy_volume, CAST(a.sell_volume AS DECIMAL(28,0)) AS sell_volume,
       a.buy_trades, a.sell_trades, CAST(sum(b.buy_volume - b.sell_volume) AS DECIMAL(28,0)) AS cumulative_delta
FROM w a JOIN w b ON a.instrument_id = b.instrument_id AND b.window_start <= a.window_start
GROUP BY ALL
"""

TRADE_OUTLIERS_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY ts_ms, seq) AS n FROM {_TRADES}),
m AS (
  SELECT a.seq, a.instrument_id, a.ts_ms, a.price, list_sort(list(b.price)) AS p
  FROM t a JOIN t b ON a.instrument_id = b.instrument_id AND b.n BETWEEN a.n - 10 AND a.n + 10 AND b.n <> a.n
  GROUP BY ALL),
d AS (SELECT *, CAST((p[(len(p) + 1) // 2] + p[len(p) // 2 + 1]) * 0.5 AS DECIMAL(19,3)) AS median_price FROM m)
SELECT seq, instrument_id, ts_ms, price, median_price FROM d WHERE abs(price - median_price) * 5 > abs(median_price)
"""
