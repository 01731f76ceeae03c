"""Traffic audit: records, bytes and the largest record per topic and key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.dedup import dedup_records

AUDIT_COLUMNS = ["topic", "key", "records", "total_bytes", "max_bytes", "null_values"]


def value_sizes(log: DataFrame) -> DataFrame:
    """The log's records with the length of the value (NULL for none) in place of the value."""
    return log.select("topic", "partition", "offset", "key", F.octet_length("value").cast("bigint").alias("size"))


def audit_measures() -> list:
    size = F.coalesce(F.col("size"), F.lit(0).cast("bigint"))
    return [F.count(F.lit(1)).alias("records"), F.sum(size).alias("total_bytes"),
            F.max(size).alias("max_bytes"), F.count_if(F.col("size").isNull()).alias("null_values")]


def traffic_audit(*logs: DataFrame) -> DataFrame:
    """Per topic and key (bytes compared exactly, NULL keys one group) over the union of ``logs``.

    Only lengths are shuffled to find copies; the totals are a hash aggregate
    with map-side partial aggregation, so a hot key costs one partial row per task.
    """
    union = value_sizes(logs[0])
    for other in logs[1:]:
        union = union.unionByName(value_sizes(other))
    return dedup_records(union).groupBy("topic", "key").agg(*audit_measures()).select(*AUDIT_COLUMNS)
