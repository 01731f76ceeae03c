"""How corpus filters interact: what each removes in any order, and what it costs in labelled documents.

Each filter is known by the table of the ids that fail it.  Left-semi and left-anti
joins with one table after the other part the documents into those that it removes
and those that survive it, so documents with the same fate stay together.  As both
parts go on to the next table, the parts tell for every prefix of every order who
survives, who is removed and who would have been removed anyway.  Nothing but ids
is shuffled, once a table.
"""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe._workers import ship_by_value
from tickframe.llm.shared import pieces, saved, texts

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = b"#$%&*|"
MIN_WORDS = 200
FREQUENT = 1000  # a text with more than this part of all rows is joined by broadcast


def failed_checks(text: bytes | None) -> tuple[bool, bool, bool, bool]:
    """Whether a text is short, repeats its words, has many capitals, or has special signs."""
    text = text or b""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (len(words) < MIN_WORDS, 2 * len(set(words)) < len(words), 100 * capitals > 3 * len(text.decode()),
            len(text.translate(None, SIGNS)) < len(text))


def measured(documents: DataFrame) -> DataFrame:
    """``(row, doc_id, part, A, B, C, D, text_hash)`` for each row of ``documents(doc_id, text, lang)``; ``row`` is unique."""

    def check(batches):
        for batch in pieces(batches):
            found = texts(batch["text"])
            flags = list(zip(*map(failed_checks, found))) or [()] * 4
            yield pa.record_batch([batch["doc_id"], batch["part"], *(pa.array(f, pa.bool_()) for f in flags),
                                   pa.array([xxhash.xxh3_128_digest(t or b"") for t in found], pa.binary())],
                                  names=["doc_id", "part", "A", "B", "C", "D", "text_hash"])

    slim = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    rows = slim.mapInArrow(check, "doc_id long, part string, A boolean, B boolean, C boolean, D boolean, text_hash binary")
    return saved(rows.withColumn("row", F.monotonically_increasing_id()), "measured")


def later_copies(rows: DataFrame) -> DataFrame:
    """The ``row`` of each document whose text a smaller ``doc_id`` has too.

    Texts with more than a thousandth of all rows, of which there are fewer than
    a thousand, are broadcast, so that no task gets all copies of one text.
    """
    groups = saved(rows.groupBy("text_hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"), "copied_texts")
    frequent = F.col("copies") > rows.count() / FREQUENT
    many = F.broadcast(groups.where(frequent).drop("copies"))
    few = rows.join(many, "text_hash", "left_anti").join(groups.where(~frequent).drop("copies"), "text_hash")
    return rows.join(many, "text_hash").select("row", "doc_id", "first").union(few.select("row", "doc_id", "first")).where("doc_id > first").select("row")


def failing_ids(rows: DataFrame) -> dict[str, DataFrame]:
    """A stored table of ids for each of the five filters."""
    failing = {name: rows.where(name).select("row") for name in "ABCD"} | {"E": later_copies(rows)}
    return {name: saved(ids, f"failing_{name}") for name, ids in failing.items()}


def parted(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``rows(row, part)`` with a column for each of the id ``tables``: whether it has the row."""
    for name, ids in tables.items():
        removed, survivors = rows.join(ids, "row", "left_semi"), rows.join(ids, "row", "left_anti")
        rows = saved(removed.withColumn(name, F.lit(True)).union(survivors.withColumn(name, F.lit(False))), f"parted_{name}")
    return rows


def interactions(rows: DataFrame, failing: dict[str, DataFrame], good: DataFrame, toxic: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each ``part`` of ``rows(row, part)``.

    ``failing`` has the ids that each filter removes, by its one-letter name; ``good``
    and ``toxic`` have the ids of labelled documents.  All are tables with the
    column ``row``.

    Returns ``part``, ``filter_order`` (the letters), ``step`` (from 1) and counts of
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing it, but
    removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (labelled ones removed by it), and ``shapley``: what the filter
    removes, summed over all orders.  No rows give no result.
    """
    names = list(failing)
    fates = parted(rows.select("row", "part"), failing | {"good": good, "toxic": toxic})
    bit = {name: 1 << k for k, name in enumerate(names)}
    fate = sum((F.when(F.col(name), bit[name]).otherwise(0) for name in names), F.lit(0))
    fates = fates.groupBy("part", fate.alias("fate"), "good", "toxic").agg(F.count("*").alias("n"))

    # Every set of filters that can come before another one; 2^5 of them instead of 5! orders.
    before = fates.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))))
    tried = before.withColumn("filter", F.explode(F.array(*map(F.lit, bit.values())))).where("before & filter = 0")
    fails, gone = F.expr("fate & filter != 0"), F.expr("fate & before != 0")
    count = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    steps = tried.groupBy("part", "before", "filter").agg(
        count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"), count(fails & gone).alias("redundant"),
        count(F.expr("fate = filter")).alias("unique_fails"), count(fails & ~gone & F.col("good")).alias("good_lost"),
        count(fails & ~gone & F.col("toxic")).alias("toxic_lost"))

    orders = [("".join(order), k + 1, sum(bit[x] for x in order[:k]), bit[name]) for order in permutations(names) for k, name in enumerate(order)]
    orders = rows.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, filter int")
    return steps.join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``interactions`` of five text filters over ``documents(doc_id, text, lang)``, by language.

    The filters remove texts A of under 200 words, B with under half of their words
    distinct, C with over 3 % capitals, D with any of ``#$%&*|`` and E that a smaller ``doc_id``
    has too.  A NULL text is empty, a NULL language the part ``""``.  Each row counts, also
    those that share a ``doc_id``; without one, a row is never a later copy and has no
    labels.  ``labels(doc_id, quality, toxic)`` marks good documents with quality 1 and
    toxic ones with toxic 1.  Other columns are not read.
    """
    rows = measured(documents)
    labelled = lambda which: saved(rows.join(labels.where(which).select("doc_id"), "doc_id", "left_semi").select("row"), "labelled")
    return interactions(rows, failing_ids(rows), labelled("quality = 1"), labelled("toxic = 1"))


ship_by_value(__name__)
