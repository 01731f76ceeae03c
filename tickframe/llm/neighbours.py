"""Approximate nearest neighbours by cosine along shifted Hilbert curves.

Every vector is projected at random onto a few axes, and its place on a Hilbert
curve through the projected space is its sort key; several curves differ in
axes and shift.  Near vectors tend to be close in at least one of the orders,
so each query is compared with a window of the rows around it in every order.

How wide the windows must be depends on the data: where vectors form groups, a
few hundred rows do; where they fill all dimensions evenly, a large part of the
table is needed.  The width is therefore measured on some queries whose true
neighbours are known from a full search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe._workers import ship_by_value
from tickframe.llm.shared import saved

CURVES, AXES, BITS = 4, 6, 8
# Queries searched in full to measure the window, and the share of their neighbours it must cover.
TRIALS, COVERED = 128, 0.96
MIN_BLOCK, MAX_BLOCK = 512, 16_384


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of grid cells, one row of integers below ``2 ** bits`` for each point."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns of the curve, from the largest cube to the smallest
        one, low = 1 << level, (1 << level) - 1
        for k in range(n):
            turned = (x[k] & one) != 0
            swap = np.where(turned, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[k] ^= swap
    for k in range(1, n):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            key = key << 1 | x[k] >> level & 1
    return key


def curve_keys(unit: np.ndarray, curve: int) -> np.ndarray:
    """Sort keys of unit vectors on one of the curves."""
    rng = np.random.default_rng(100 + curve)
    axes = np.linalg.qr(rng.normal(size=(unit.shape[1], min(AXES, unit.shape[1]))))[0]
    spread = (unit @ axes) * np.sqrt(unit.shape[1]) / 6 + 0.5 + rng.uniform(-0.1, 0.1, axes.shape[1])  # three deviations to each side
    return hilbert_keys(np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))


def _matrix(column) -> np.ndarray:
    found = np.frombuffer(b"".join(column.to_pylist()), np.float64)
    return found.reshape(len(column), -1) if len(column) else found.reshape(0, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def best(similar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest values of each row, with all that equal the last."""
    if similar.shape[1] > k:
        least = np.partition(similar, similar.shape[1] - k, axis=1)[:, -k, None]
        return np.nonzero(similar >= least - 1e-12)
    return np.nonzero(np.isfinite(similar))


def nearest(vectors: DataFrame, queries: str, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of largest cosine for each row where the SQL condition ``queries`` on vec_id holds.

    ``vectors(vec_id, embedding)``.  A row is not its own neighbour; ties go to the
    smaller vec_id.  Rows without an id, and vectors that are NULL, empty, zero, of
    another length than most, or with a NULL or non-finite part take no part.
    With at most ``k`` other rows all are returned.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.where("vec_id is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(v, x -> x <> 0)")
    length = rows.agg(F.mode(F.size("v"))).first()[0]
    packed = saved(rows.where(F.size("v") == F.lit(length or 0)).mapInArrow(_pack, "vec_id long, vector binary").withColumn(
        "is_query", F.expr(queries)), "vectors")
    # Equal vectors are one point; of its rows, the first k + 1 can be among the nearest of any query.
    order = Window.partitionBy("vector").orderBy("vec_id")
    first = packed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    points = first.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).withColumn("point", F.col("ids")[0])
    asked = packed.where("is_query").select("vector").distinct().withColumn("is_query", F.lit(True))
    points = saved(points.join(asked, "vector", "left").withColumn("is_query", F.coalesce("is_query", F.lit(False))), "points")
    ranked = _ranked(points)
    block = min(MAX_BLOCK, max(MIN_BLOCK, (reach := _reach(points, ranked, k))))
    found = _window_search(ranked, reach, block, k + 1).distinct()
    query_rows = packed.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").join(
        points.select("vector", F.col("point").alias("query")), "vector").select("query_id", "query")
    top = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    candidates = found.join(points.select("point", "ids"), "point").select("query", "score", F.explode("ids").alias("vec_id"))
    candidates = candidates.withColumn("place", F.row_number().over(top)).where(F.col("place") <= k + 1)
    final = Window.partitionBy("query_id").orderBy("place")
    return query_rows.join(candidates, "query").where("query_id <> vec_id").withColumn("rank", F.row_number().over(final)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _pack(batches):
    for batch in batches:
        packed = [(np.array(x) + 0.0).tobytes() for x in batch["v"].to_pylist()]
        yield pa.record_batch([batch["vec_id"], pa.array(packed, pa.binary())], names=["vec_id", "vector"])


def _ranked(points: DataFrame) -> DataFrame:
    """``(curve, rank, point, vector, is_query)``: the points in the order of each curve."""

    def place(batches):
        for batch in batches:
            unit = _unit(_matrix(batch["vector"]))
            for curve in range(CURVES if len(unit) else 0):
                yield pa.record_batch([pa.array(np.full(len(unit), curve, np.int32)), pa.array(curve_keys(unit, curve)), *map(batch.column, ("point", "vector", "is_query"))],
                                      names=["curve", "key", "point", "vector", "is_query"])

    keyed = saved(points.select("point", "vector", "is_query").mapInArrow(
        place, "curve int, key long, point long, vector binary, is_query boolean"), "curves")
    ordered = saved(keyed.repartitionByRange("curve", "key", "point").sortWithinPartitions("curve", "key", "point").withColumn(
        "at", F.monotonically_increasing_id()), "curves")
    # The upper bits of "at" number the partitions in order, the lower 33 the rows within each.
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("part")).count().orderBy("part").collect()
    before = {r["part"]: sum(x["count"] for x in sizes[:i]) for i, r in enumerate(sizes)}
    offsets = ordered.sparkSession.createDataFrame(list(before.items()) or [(0, 0)], "part long, before long")
    return ordered.withColumn("part", part).join(F.broadcast(offsets), "part").select(
        "curve", (F.col("before") + row).alias("rank"), "point", "vector", "is_query")


def _reach(points: DataFrame, ranked: DataFrame, k: int) -> int:
    """How many rows to each side windows need, from the true neighbours of some queries."""
    trials = points.where("is_query").orderBy(F.xxhash64("point"), "point").limit(TRIALS).select("point", "vector").toArrow()
    if not len(trials):
        return 0
    shared = points.sparkSession.sparkContext.broadcast((trials["point"].to_numpy(), _unit(_matrix(trials["vector"]))))

    def search(batches):
        ids, asked = shared.value
        for batch in batches:
            similar = asked @ _unit(_matrix(batch["vector"])).T if len(batch) else np.zeros((len(asked), 0))
            similar[ids[:, None] == batch["point"].to_numpy()[None]] = -np.inf
            q, c = best(similar, k)
            yield pa.record_batch([pa.array(ids[q]), pa.array(batch["point"].to_numpy()[c]), pa.array(similar[q, c])], names=["query", "point", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    true = points.select("point", "vector").mapInArrow(search, "query long, point long, score double").withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= k).select("query", "point")
    places = ranked.select("curve", "rank", "point")
    apart = F.broadcast(true).join(places, "point").join(
        F.broadcast(true.select("query").distinct()).join(places.toDF("curve", "own", "query"), "query"), ["query", "curve"])
    apart = apart.groupBy("query", "point").agg(F.min(F.abs(F.col("rank") - F.col("own"))).alias("apart"))
    return int(apart.agg(F.percentile("apart", F.lit(COVERED))).first()[0] or 0) + 1


def _window_search(ranked: DataFrame, reach: int, block: int, k: int) -> DataFrame:
    """``(query, point, score)``: the best ``k`` points of each block that a query's window touches.

    A block has ``block`` rows of one curve, and it meets the queries within
    ``reach`` rows of it, so no group grows with the table while the reach does not.
    """
    rows = ranked.select("curve", F.floor(F.col("rank") / block).alias("block"), F.lit(False).alias("asks"), "point", "vector")
    first, last = F.floor((F.col("rank") - reach) / block), F.floor((F.col("rank") + reach) / block)
    asks = ranked.where("is_query").select("curve", F.explode(F.sequence(first, last)).alias("block"), F.lit(True).alias("asks"), "point", "vector")

    def search(table: pa.Table) -> pa.Table:
        asks, ids, unit = table["asks"].to_numpy(), table["point"].to_numpy(), _unit(_matrix(table["vector"]))
        found = [np.zeros((0, 3))]
        rows, vectors = ids[~asks], unit[~asks]
        for at in range(0, int(asks.sum()) if len(rows) else 0, 1024):
            own = ids[asks][at:at + 1024]
            similar = unit[asks][at:at + 1024] @ vectors.T
            q, c = best(similar, k)
            exact = np.einsum("ij,ij->i", unit[asks][at:at + 1024][q], vectors[c])
            found.append(np.rec.fromarrays([own[q], rows[c], exact]))
        query, point, score = (np.concatenate([f[n] for f in found[1:]]) if len(found) > 1 else np.zeros(0, t)
                               for n, t in (("f0", np.int64), ("f1", np.int64), ("f2", float)))
        return pa.table({"query": query, "point": point, "score": np.clip(score, -1.0, 1.0)})

    return rows.union(asks).groupBy("curve", "block").applyInArrow(search, "query long, point long, score double")


ship_by_value(__name__)
