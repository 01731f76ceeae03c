"""Streaming jobs over the logs: compaction, traffic totals, the feed and intake.

Each job returns its result after taking in all there is, or, with a ``trigger``, the
handle of a query that keeps running; the function after the job reads the result then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.config import DAY_MS
from tickframe.operators import feed as feed_ops
from tickframe.operators.audit import AUDIT_COLUMNS, audit_measures, value_sizes
from tickframe.operators.candles import window_start
from tickframe.operators.orders import quarantine, validate_orders, execution_reports
from tickframe.plans.intake import number_records
from tickframe.plans.jobs import COMPACTED_COLUMNS
from tickframe.plans.tables import UpsertTable
from tickframe.sources.logs import decode_market_updates_full, decode_trade_records, market_columns, next_offsets
from tickframe.sources.tables import read_stream
from tickframe.streaming.common import BATCH_COL, read_batches, run_stream, unseen, write_batch

LOG_KEY = ["topic", "partition", "offset"]


def stream_changelog_compaction(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """Keep the decoded compacted table current while the changelog at ``source`` streams in.

    Each batch upserts its latest record per key with the offset as version,
    so late, replayed or repeated records never replace a newer one, and a
    NULL value deletes the key.
    """
    updates = read_stream(spark, source, "market_updates")
    table = _compacted(spark, out_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("topic", "key").agg(
            F.max_by(F.struct("partition", "offset", "value", "timestamp"), "offset").alias("_r")).select(
            "topic", "key", *[F.col(f"_r.{c}").alias(c) for c in ("partition", "offset", "value", "timestamp")])
        decoded = market_columns(decode_market_updates_full(latest, deduplicate=False))
        rows = latest.select("topic", "partition", "offset", "key", F.col("value").isNull().alias("_tomb")).join(
            decoded, ["topic", "partition", "offset"])
        table.upsert(rows.select(*COMPACTED_COLUMNS, "_tomb"), write_id=batch_id, deleted_col="_tomb")

    return run_stream(updates.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint", trigger, lambda: compacted_state(spark, out_dir))


def _compacted(spark: SparkSession, out_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{out_dir}/compacted", ["topic", "key"], version_col="offset")


def compacted_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table that ``stream_changelog_compaction`` has so far."""
    return _compacted(spark, out_dir).current().select(*COMPACTED_COLUMNS)


def stream_traffic_audit(spark: SparkSession, sources: list[str], out_dir: str, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """Live traffic totals per topic and key over several log streams.

    The lengths of all records are kept by offset, so a copy counts once
    whenever it arrives; the totals of the keys of a batch are updated after it.
    """
    streams = [value_sizes(read_stream(spark, s, "trade_log")) for s in sources]
    union = streams[0]
    for other in streams[1:]:
        union = union.unionByName(other)
    table = _totals(spark, out_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(unseen(batch, f"{out_dir}/sizes", batch_id, LOG_KEY, "offset"), f"{out_dir}/sizes", batch_id)
        sizes = read_batches(spark, f"{out_dir}/sizes").where(F.col(BATCH_COL) == batch_id)
        write_batch(sizes.groupBy("topic", "key").agg(*audit_measures()), f"{out_dir}/parts", batch_id)
        parts = read_batches(spark, f"{out_dir}/parts").where(F.col(BATCH_COL) <= batch_id)
        changed = parts.where(F.col(BATCH_COL) == batch_id).select(F.col("topic").alias("_topic"), F.col("key").alias("_key"))
        parts = parts.join(changed, (F.col("topic") == F.col("_topic")) & F.col("key").eqNullSafe(F.col("_key")), "left_semi")
        table.upsert(parts.groupBy("topic", "key").agg(
            F.sum("records").alias("records"), F.sum("total_bytes").alias("total_bytes"), F.max("max_bytes").alias("max_bytes"),
            F.sum("null_values").alias("null_values")), write_id=batch_id)

    return run_stream(union.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint", trigger, lambda: traffic_totals(spark, out_dir))


def _totals(spark: SparkSession, out_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{out_dir}/totals", ["topic", "key"])


def traffic_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals that ``stream_traffic_audit`` has so far."""
    return _totals(spark, out_dir).current().select(*AUDIT_COLUMNS)


FEED_DELIVERY_COLUMNS = ["session_id", "topic", "partition", "offset", "kind", "instrument_id", "ts_ms", "json"]


def feed_service(spark: SparkSession, source: str, sessions: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """Tail both changelogs and deliver every message to the sessions open at its time.

    Per batch: leave out records that an earlier batch had, decode keys and
    values, render each view as JSON once, merge both kinds, fan out to
    sessions, and count skipped records.  Deliveries are written per batch, so
    a restart neither loses nor repeats one.
    """
    updates = read_stream(spark, source, "market_updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = unseen(batch, f"{out_dir}/staging", batch_id, LOG_KEY, "offset")
        write_batch(decode_market_updates_full(new, deduplicate=False), f"{out_dir}/staging", batch_id)
        full = spark.read.parquet(f"{out_dir}/staging/{BATCH_COL}={batch_id}")
        skipped = full.where(F.col("error").isNotNull()).groupBy("error").agg(F.count(F.lit(1)).alias("records"))
        write_batch(skipped, f"{out_dir}/skipped", batch_id)
        messages = feed_ops.feed_messages(full)
        write_batch(feed_ops.fan_out(messages, sessions).select(*FEED_DELIVERY_COLUMNS),
                    f"{out_dir}/deliveries", batch_id)

    return run_stream(updates.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint", trigger, lambda: feed_deliveries(spark, out_dir))


def feed_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """What ``feed_service`` has delivered so far."""
    return read_batches(spark, f"{out_dir}/deliveries").select(*FEED_DELIVERY_COLUMNS)


def order_intake_stream(spark: SparkSession, source: str, instruments: DataFrame, existing_log: DataFrame,
                        out_dir: str, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """The intake job on a stream of order requests, appending to the trade log once per request.

    A batch leaves out requests that an earlier one decided, however long ago.
    It numbers its records from the ends that the batches before it left
    (never its own, so a replayed batch writes the same offsets again), and
    writes its log segment, quarantine, outcomes and new ends into its batch folder.
    """
    requests = read_stream(spark, source, "order_requests")
    log_dir, ends_dir = f"{out_dir}/log", f"{out_dir}/ends"

    def ends(batch_id: int) -> DataFrame:
        if batch_id == 0:
            return next_offsets(existing_log)
        earlier = read_batches(spark, ends_dir).where(F.col(BATCH_COL) < batch_id)
        return earlier.groupBy("partition").agg(F.max("next_offset").alias("next_offset"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(unseen(batch, f"{out_dir}/requests", batch_id, ["request_id"], "request_id"), f"{out_dir}/requests", batch_id)
        new = spark.read.schema(batch.schema).parquet(f"{out_dir}/requests/{BATCH_COL}={batch_id}")
        write_batch(validate_orders(new, instruments), f"{out_dir}/validated", batch_id)
        validated = spark.read.parquet(f"{out_dir}/validated/{BATCH_COL}={batch_id}")
        write_batch(number_records(execution_reports(validated), ends(batch_id)), f"{out_dir}/numbered", batch_id)
        numbered = spark.read.parquet(f"{out_dir}/numbered/{BATCH_COL}={batch_id}")
        write_batch(numbered.drop("request_id"), log_dir, batch_id)
        write_batch(next_offsets(numbered).union(ends(batch_id)).groupBy("partition").agg(F.max("next_offset").alias("next_offset")), ends_dir, batch_id)
        write_batch(quarantine(validated, new), f"{out_dir}/quarantine", batch_id)
        outcomes = validated.select("request_id", "reject_reason").join(
            numbered.select("request_id", "partition"), "request_id", "left")
        write_batch(outcomes, f"{out_dir}/outcomes", batch_id)

    return run_stream(requests.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint", trigger, lambda: intake_outcomes(spark, out_dir))


def intake_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """What ``order_intake_stream`` has decided so far."""
    return read_batches(spark, f"{out_dir}/outcomes").select("request_id", "reject_reason", "partition")


def trade_history_load(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None) -> DataFrame | StreamingQuery:
    """Land the trade log in a history table by day, and what cannot be read in a quarantine; return both counted.

    A record lands once, whenever its copies arrive.  ``day_start`` is the UTC
    day of the record's time.
    """
    log = read_stream(spark, source, "trade_log")
    history, quarantined = f"{out_dir}/history", f"{out_dir}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = unseen(unseen(batch, history, batch_id, LOG_KEY, "offset"), quarantined, batch_id, LOG_KEY, "offset")
        records = decode_trade_records(new, "value", "timestamp").withColumn(
            "day_start", window_start(F.unix_millis("timestamp"), DAY_MS)).persist()
        write_batch(records.where("error is null").drop("error", "value"), history, batch_id, "day_start")
        write_batch(records.where("error is not null").select(*LOG_KEY, "timestamp", "day_start", "error", "value"), quarantined, batch_id)
        records.unpersist()

    return run_stream(log.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint", trigger, lambda: landed_records(spark, out_dir))


def landed_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per topic, partition and day: the records that ``trade_history_load`` has landed in ``out_dir``, by outcome."""
    nothing = spark.createDataFrame([], "topic string, partition int, offset bigint, day_start bigint, error string")
    good = read_batches(spark, f"{out_dir}/history", nothing).select(*LOG_KEY, F.col("day_start").cast("bigint"), F.lit(None).cast("string").alias("error"))
    bad = read_batches(spark, f"{out_dir}/quarantine", nothing).select(*LOG_KEY, "day_start", "error")
    errors = {"null_values": "null_value", "undecodable": "undecodable", "bad_decimals": "bad_decimal"}
    return good.unionByName(bad).groupBy("topic", "partition", "day_start").agg(
        F.count("*").alias("records"), F.count_if(F.col("error").isNull()).alias("trades"),
        *[F.count_if(F.col("error") == e).alias(c) for c, e in errors.items()],
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
