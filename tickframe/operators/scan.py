"""Skew-safe running aggregates along an ordering column.

A plain ``Window.partitionBy(key).orderBy(order)`` sends all rows of a key to
one task, so one hot instrument (or log partition) would serialize the job.
Instead the ordering column is cut into chunks of about equal row counts, however
dense or sparse its values are, so a hot key is spread over many of them.  The
cuts are quantiles, measured over that column alone; after that a row's
chunk follows from the row, and every retry sees the same chunks.  Each chunk
computes its local running aggregate, a small table of
chunk totals gives every chunk the aggregate of all earlier chunks of its
key, and the two are combined.  Works for associative aggregates:
max, min, sum and count.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a chunk, as long as there are no more chunks than this.
CHUNK_ROWS = 1 << 16
MAX_CHUNKS = 4096

_AGG = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}
_ROLLUP = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.sum}


def _combine(fn: str, local: Column, prior: Column) -> Column:
    if fn == "max":
        return F.greatest(local, prior)
    if fn == "min":
        return F.least(local, prior)
    if fn == "count":
        return F.coalesce(local, F.lit(0)) + F.coalesce(prior, F.lit(0))
    return F.when(local.isNull() & prior.isNull(), F.lit(None)).otherwise(
        F.coalesce(local, F.lit(0)) + F.coalesce(prior, F.lit(0)))


def in_chunks(df: DataFrame, column: str, width: int | None = None) -> DataFrame:
    """``df`` with ``_chunk``, which ascends with ``column``: of ``width`` values each, or else of about ``CHUNK_ROWS`` rows.

    Cuts are made in floating point from the least value on, so values closer than
    the range divided by 2^53 stay together.
    """
    if width:
        return df.withColumn("_chunk", F.expr(f"{column} div {width}L"))
    rows, least = df.agg(F.count(column), F.min(column)).first()
    chunks = min(MAX_CHUNKS, -(-rows // CHUNK_ROWS))
    if chunks < 2:
        return df.withColumn("_chunk", F.lit(0.0))
    df = df.withColumn("_from_least", F.col(column) - F.lit(least))
    shares = F.array(*[F.lit(k / chunks) for k in range(1, chunks)])
    cuts = df.agg(F.percentile_approx("_from_least", shares, 2 * MAX_CHUNKS)).first()[0]
    splits = [float("-inf"), *sorted(set(map(float, cuts))), float("inf")]
    return Bucketizer(splits=splits, inputCol="_from_least", outputCol="_chunk").transform(df).drop("_from_least")


def running_aggregate(df: DataFrame, key: str, order: str, measures: list[tuple[str, str, str]],
                      inclusive: bool = True, width: int | None = None, dedup: bool = False,
                      cut_by: str | None = None) -> DataFrame:
    """Add running aggregates per ``key`` along ``order`` (which must be unique per row).

    ``measures`` holds ``(output name, function, input column)`` with function
    one of max, min, sum, count.  ``inclusive`` includes the current row in
    its own frame; otherwise the frame is the rows strictly before it (and
    max/min of an empty frame are NULL).  ``dedup`` first drops rows
    repeating an ``order`` value.

    Chunks are cut by ``cut_by`` (default ``order``; it must be an integer and
    ascend with ``order``): into ``width`` values each if given, else by row counts.
    """
    chunked = in_chunks(df, cut_by or order, width)
    if dedup:
        chunked = chunked.dropDuplicates([order])

    frame_end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = chunked.select("*", *[_AGG[fn](F.col(col)).over(local_w).alias(f"_loc_{name}")
                                  for name, fn, col in measures])

    totals = chunked.groupBy(key, "_chunk").agg(*[_AGG[fn](F.col(col)).alias(f"_tot_{name}")
                                                   for name, fn, col in measures])
    prior_w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(key, "_chunk", *[_ROLLUP[fn](F.col(f"_tot_{name}")).over(prior_w).alias(f"_pri_{name}")
                                           for name, fn, _ in measures])

    joined = local.join(prior, [key, "_chunk"], "left")
    return joined.select(*df.columns,
                         *[_combine(fn, F.col(f"_loc_{name}"), F.col(f"_pri_{name}")).alias(name)
                           for name, fn, _ in measures])
