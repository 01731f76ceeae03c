"""The documents that best match each of a set of texts, by a term weighting in whole numbers.

A tile of items has a small vocabulary of its own.  Documents are read in tiles too:
the impacts of their terms form a dense matrix, and one product with the matrix
of term weights scores every document of the tile for every item.  Products run
in float64; parts of the vocabulary are narrow enough for every sum to stay below
2^53, so all scores are exact.  Tasks keep only the best rows of each item.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe._workers import ship_by_value
from tickframe.llm.shared import saved, texts

# Bytes between terms become spaces, and A-Z lower case; terms are digits, letters and all beyond ASCII.
TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
ITEMS, TERMS, DOCUMENTS = 256, 4096, 256  # of a tile
PASS_TERMS = 1 << 20  # terms of all items in one pass over the documents
IMPACT = 10**6  # no impact is larger
NO_ID = np.iinfo(np.int64).max  # of a document without one


def terms(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


@dataclass
class Tile:
    """Items with the columns of their terms; ``places`` has the columns' places in the vocabulary of the pass, ``weights`` their weights."""

    items: list[int]
    pairs: np.ndarray  # rows: (place of the item, column)
    places: np.ndarray
    weights: np.ndarray | None = None


def tiles(item_terms: Iterable[tuple[int, list[bytes]]]) -> Iterator[tuple[dict[bytes, int], list[Tile]]]:
    """The vocabulary and tiles of each pass over the documents."""
    vocabulary, found, room = {}, [], PASS_TERMS
    for part in batched(item_terms, ITEMS):
        own = {t: k for k, t in enumerate(sorted({t for _, ts in part for t in ts}))}
        pairs = np.array([(k, own[t]) for k, (_, ts) in enumerate(part) for t in ts], np.int64).reshape(-1, 2)
        if found and len(pairs) > room:
            yield vocabulary, found
            vocabulary, found, room = {}, [], PASS_TERMS
        room -= len(pairs)
        found.append(Tile([i for i, _ in part], pairs, np.array([vocabulary.setdefault(t, len(vocabulary)) for t in own], np.int64)))
    if found:
        yield vocabulary, found


def occurrences(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[tuple]:
    """For each tile of documents: their ids, their lengths in terms, and (document, term, times) for terms in the vocabulary."""
    for batch in batches:
        for at in range(0, batch.num_rows, DOCUMENTS):
            part = batch.slice(at, DOCUMENTS)
            lengths, keys = [], []
            for k, text in enumerate(texts(part["text"])):
                own = terms(text)
                lengths.append(len(own))
                known = np.fromiter(map(vocabulary.get, own, repeat(-1)), np.int64, len(own))
                keys.append(known[known >= 0] + k * len(vocabulary))
            key, times = np.unique(np.concatenate(keys), return_counts=True) if vocabulary else (np.zeros(0, np.int64),) * 2
            yield part["doc_id"], lengths, *np.divmod(key, max(1, len(vocabulary))), times


def corpus_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all, and for each term of the vocabulary the documents that have it."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        having, filled, total = np.zeros(len(shared.value), np.int64), 0, 0
        for _, lengths, _, term, _ in occurrences(batches, shared.value):
            having += np.bincount(term, minlength=len(having))
            filled, total = filled + sum(n > 0 for n in lengths), total + sum(lengths)
        found = np.flatnonzero(having)
        yield pa.record_batch([pa.array(np.concatenate([[-2, -1], found])), pa.array(np.concatenate([[filled, total], having[found]]))], names=["term", "n"])

    having = np.zeros(len(vocabulary) + 2, np.int64)
    for term, n in documents.select("doc_id", "text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        having[term] = n
    return int(having[-2]), int(having[-1]), having[:-2]


def weigh(having: np.ndarray, filled: int) -> np.ndarray:
    """The weight of each term that so many of the ``filled`` documents have."""
    return np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)


def scores(tile: Tile, size: int, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Scores of ``size`` documents (columns) for the items of a tile (rows)."""
    total = np.zeros((len(tile.items), size), np.int64)
    width = min(TERMS, (2**53 - 1) // (IMPACT * max(1, int(tile.weights.max(initial=0)))))
    for at in range(0, len(tile.places), width):
        terms = min(width, len(tile.places) - at)
        items, documents = np.zeros((len(tile.items), terms)), np.zeros((terms, size))
        item, column = tile.pairs[(tile.pairs[:, 1] >= at) & (tile.pairs[:, 1] < at + terms)].T
        items[item, column - at] = tile.weights[column]
        own = (columns >= at) & (columns < at + terms)
        documents[columns[own] - at, rows[own]] = impacts[own]
        total += (items @ documents).astype(np.int64)
    return total


class Best:
    """The best ``k`` rows (item, score, id) of each item so far; of equal scores the smaller ids."""

    def __init__(self, items: int, k: int):
        self.k, self.least, self.rows, self.waiting = k, np.ones(items, np.int64), [], 0

    def add(self, found: np.ndarray, ids: np.ndarray) -> None:
        item, document = np.nonzero(found >= self.least[:, None])
        self.rows.append(np.stack([item, found[item, document], ids[document]]))
        self.waiting += len(item)
        if self.waiting > 2 * self.k * len(self.least):
            self.tidy()

    def tidy(self) -> np.ndarray:
        rows = np.concatenate(self.rows, axis=1) if self.rows else np.zeros((3, 0), np.int64)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(len(self.least)))
        rank = np.arange(rows.shape[1]) - first[rows[0]]
        self.least[rows[0, rank == self.k - 1]] = rows[1, rank == self.k - 1]
        self.rows, self.waiting = [rows[:, rank < self.k]], 0
        return self.rows[0]


def candidates(documents: DataFrame, vocabulary: dict[bytes, int], found: list[Tile], k: int) -> DataFrame:
    """``(item, doc_id, score)``: each task's best ``k`` documents of each item."""
    filled, total, having = corpus_counts(documents, vocabulary)
    for tile in found:
        tile.weights = weigh(having[tile.places], filled)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, found))

    def search(batches):
        vocabulary, found = shared.value
        best = [Best(len(tile.items), k) for tile in found]
        for ids, lengths, row, term, times in occurrences(batches, vocabulary):
            ids = ids.fill_null(NO_ID).to_numpy(zero_copy_only=False)
            length = np.array([50 + 50 * n * filled // max(1, total) for n in lengths], np.int64)
            impacts = 1_000_000_000 * times // (1000 * times + 20 * length[row])
            for tile, own in zip(found, best):
                column = np.full(len(vocabulary), -1, np.int64)
                column[tile.places] = np.arange(len(tile.places))
                own.add(scores(tile, len(ids), row, column[term], impacts), ids)
        for tile, own in zip(found, best):
            item, score, ids = own.tidy()
            yield pa.record_batch([pa.array(np.array(tile.items, np.int64)[item]), pa.array(ids, mask=ids == NO_ID), pa.array(score)], names=["item", "doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, "item long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each item with a score above 0.

    ``documents(doc_id, text)`` and ``items(item_id, text)`` are compared by their terms: runs
    of digits, letters and characters beyond ASCII, with A-Z in lower case.  A score sums
    over the item's distinct terms a weight, larger for terms in few documents, times an impact, which grows with
    the term's share of the document.  Equal scores rank by ``doc_id``, those without one last.

    Every row of ``documents`` counts and can be returned, also repeated ones.  Rows of
    ``items`` with the same ``item_id`` are one item.  Texts that are NULL or have no
    terms match nothing.  Other columns are not read.
    """
    def split(batches):
        for batch in batches:
            found = [(i, t) for i, text in zip(range(batch.num_rows), texts(batch["text"])) for t in set(terms(text))]
            rows, own = zip(*found) if found else ((), ())
            yield pa.record_batch([batch["item_id"].take(pa.array(rows, pa.int64())), pa.array(own, pa.binary())], names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    grouped = items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, term binary").groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    grouped = saved(grouped.withColumn("item", F.monotonically_increasing_id()), "items")
    best = [candidates(documents, *part, k) for part in tiles((r["item"], [bytes(t) for t in r["terms"]]) for r in grouped.select("item", "terms").toLocalIterator())]
    if not best:
        return documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    found = best[0]
    for more in best[1:]:
        found = found.union(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(grouped.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


ship_by_value(__name__)
