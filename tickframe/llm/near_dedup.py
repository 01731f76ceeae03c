"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

1. Documents with equal shingle sets form one class, and one of them stands for it.
2. A signature has 75 MinHash values, cut into 15 chunks of 5.  Two signatures
   that differ in at most 29 places have a chunk with at most one difference
   (else 15 chunks would hold 30), so both share a key made of that chunk
   without the differing value.  Each signature is filed under all 75 such keys.
3. Under each key, signatures within 29 differences are joined into families.
4. Within a family, full shingle sets are compared; the links that hold give the groups.

At a similarity of 0.8 a pair exceeds 29 differences with a chance of 6 in
100,000, and a more similar one ever less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe._workers import ship_by_value
from tickframe.llm.components import connected_components
from tickframe.llm.shared import pieces, probably_in, saved, texts, words

CHUNKS, WIDTH = 15, 5
VALUES = CHUNKS * WIDTH
MAX_DIFFERENCES = 2 * CHUNKS - 1
# Most signatures of one key, and most shingles of one family, that are compared in one piece.
KEY_BLOCK, FAMILY_BLOCK = 4096, 1 << 21

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(7).integers(0, 2**63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; a shorter text is one run, one without words has none."""
    found = words(text)
    if not found:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(size, len(h))
    out = h[:len(h) - size + 1].copy()
    for k in range(1, size):
        out = (out ^ (out >> np.uint64(29))) * _MIX + h[k:len(h) - size + 1 + k]
    return np.unique(out)


def signature(found: np.ndarray) -> np.ndarray:
    """The 16-bit MinHash values of a non-empty set of hashes."""
    least = np.full(VALUES, 2**64 - 1, np.uint64)
    for k in range(0, len(found), 4096):
        np.minimum(least, (_FACTORS[:, None] * found[None, k:k + 4096]).min(axis=1), out=least)
    return ((least ^ (least >> np.uint64(31))) * _MIX >> np.uint64(48)).astype(np.uint16)


def _sign(documents: DataFrame, size: int) -> DataFrame:
    def sign(batches):
        for batch in pieces(batches):
            rows = []
            for text in texts(batch["text"]):
                found = shingles(text, size)
                own = signature(found) if len(found) else np.zeros(0, np.uint16)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), own.tobytes(), own.astype(np.uint8).tobytes()))
            columns = zip(*rows) if rows else [()] * 4
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.record_batch([batch["doc_id"], *map(pa.array, columns, kinds)],
                                  names=["doc_id", "n_shingles", "same", "signature", "short"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, same binary, signature binary, short binary")


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each signature: every chunk without each of its values in turn."""
    slots = np.arange(VALUES, dtype=np.uint64).reshape(1, CHUNKS, WIDTH)
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, CHUNKS, WIDTH).astype(np.uint64)
        keys = np.empty(values.shape, np.uint64)
        for gap in range(WIDTH):
            rest = [values[:, :, k] << np.uint64(16 * at) for at, k in enumerate(k for k in range(WIDTH) if k != gap)]
            keys[:, :, gap] = np.bitwise_or.reduce(rest)
        keys = ((keys + slots * _MIX) * np.uint64(0xC2B2AE3D27D4EB4F)).reshape(-1)
        yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(np.repeat(batch["doc"].to_numpy(), VALUES))], names=["key", "doc"])


def _spread(first: np.ndarray, close) -> Iterator[tuple[int, int]]:
    """Links that join whatever ``close`` joins, from items ``first``: each item found is compared with those not found yet.

    ``close(item, others)`` tells which of ``others`` are near ``item``.
    """
    waiting = first
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            item = reached.pop()
            near = close(item, waiting)
            yield from ((item, x) for x in waiting[near])
            reached += list(waiting[near])
            waiting = waiting[~near]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each key, from rows sorted by key and block pair; a key's rows may span batches."""
    def links(table: pa.Table) -> pa.RecordBatch:
        doc, run = table["doc"].to_numpy(), _runs(table)
        short = np.frombuffer(b"".join(table["short"].to_pylist()), np.uint8).reshape(-1, VALUES)
        starts = np.flatnonzero(np.diff(run, prepend=-1))
        first = np.repeat(starts, np.diff(starts, append=len(run)))
        near = (short != short[first]).sum(axis=1) <= MAX_DIFFERENCES
        a, b = [doc[first[near]]], [doc[near]]
        for k in np.unique(run[~near]):  # not all of them are near the first
            begin, end = starts[k], starts[k + 1] if k + 1 < len(starts) else len(run)
            close = lambda x, others: (short[others] != short[x]).sum(axis=1) <= MAX_DIFFERENCES
            found = np.array(list(_spread(np.arange(begin, end), close)), np.int64).reshape(-1, 2)
            a.append(doc[found[:, 0]])
            b.append(doc[found[:, 1]])
        a, b = np.concatenate(a), np.concatenate(b)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1)[a != b], axis=0)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if kept is None else pa.concat_tables([kept, table])
        run = _runs(table)
        last = int(np.searchsorted(run, run[-1])) if len(run) else 0
        kept = table.slice(last)
        if last:
            yield links(table.slice(0, last))
    if kept is not None and len(kept):
        yield links(kept)


def _runs(table: pa.Table) -> np.ndarray:
    """A number from 0 for each run of rows with equal key and blocks."""
    new = np.zeros(len(table), bool)
    for name in ("key", "i", "j"):
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def _blocks(df: DataFrame, count, item: str) -> DataFrame:
    """Deal the rows of a group into ``count`` blocks, and repeat each for every pair ``(i, j)`` of blocks with its own in it."""
    own = F.pmod(F.xxhash64(item), count).cast("int")
    return df.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), count.cast("int") - 1))).withColumns(
        {"i": F.least("_own", "_other"), "j": F.greatest("_own", "_other")}).drop("_own", "_other")


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets whose common part is at least ``percent`` of their union; sets are sorted arrays without repeats."""
    sizes = np.array([len(x) for x in sets])
    values, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])

    def index(items: np.ndarray):
        at = np.concatenate([np.arange(ends[x], ends[x + 1]) for x in items])
        order = np.argsort(shingle[at], kind="stable")
        owner = np.repeat(np.arange(len(items)), sizes[items])[order]
        return items, owner, np.concatenate([[0], np.cumsum(np.bincount(shingle[at], minlength=len(values)))])

    state = [index(np.arange(len(sets)))]

    def close(item: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) < len(state[0][0]):
            state[0] = index(others)
        items, owner, start = state[0]
        own = shingle[ends[item]:ends[item + 1]]
        lengths = start[own + 1] - start[own]
        at = np.repeat(start[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        common = np.bincount(owner[at], minlength=len(items))[np.searchsorted(items, others)]
        return 100 * common >= percent * (sizes[item] + sizes[others] - common)

    return list(_spread(np.arange(len(sets)), close))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents(doc_id, text)``.

    Documents are linked when the sets of their runs of ``shingle_words``
    words have at least ``percent`` (80 or more) of their union in common;
    ``component_id`` is the smallest doc_id that links reach, and ``kept``
    marks that document.  A shorter text counts as one run.  Texts that are
    NULL or have no words are linked with nothing and kept, as are rows
    without a doc_id.
    """
    if percent < 80:
        raise ValueError("signatures find all pairs from 80 percent on")
    signed = saved(_sign(documents, shingle_words), "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = saved(linkable.groupBy("same").agg(F.min("doc_id").alias("doc"), F.max("signature").alias("signature"),
                                                 F.max("short").alias("short"), F.max("n_shingles").alias("size")), "classes")
    families = connected_components(_near_pairs(classes))
    links = _confirmed(documents, classes.select("doc", "size"), families, shingle_words, percent)
    groups = connected_components(links).toDF("doc", "component")
    found = classes.select("same", "doc").join(groups, "doc", "left").select(
        F.col("same").alias("_same"), F.coalesce("component", "doc").alias("_component"))
    alone = F.col("n_shingles").eqNullSafe(0) | F.col("doc_id").isNull()
    return signed.join(found, (F.col("same") == F.col("_same")) & ~alone, "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("_component")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _near_pairs(classes: DataFrame) -> DataFrame:
    keys = classes.select("doc", "signature").mapInArrow(_file, "key long, doc long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    filed = keys.join(shared, "key").join(classes.select("doc", "short"), "doc")
    filed = _blocks(filed, F.ceil(F.col("n") / KEY_BLOCK), "doc").select("key", "i", "j", "doc", "short")
    return filed.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(_near, "a long, b long").distinct()


def _confirmed(documents: DataFrame, classes: DataFrame, families: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    members = saved(families.join(classes.groupBy(F.col("doc").alias("node")).agg(F.max("size").alias("size")), "node"), "families")
    pieces = members.groupBy(F.col("component").alias("family")).agg(F.ceil(F.sum("size") / FAMILY_BLOCK).alias("pieces"))
    members = members.select(F.col("node").alias("doc"), F.col("component").alias("family")).join(pieces, "family")
    rows = probably_in(documents.select(F.col("doc_id").alias("doc"), "text"), "doc", members.select("doc"))
    rows = _blocks(rows.join(members, "doc"), F.col("pieces"), "doc").select("family", "i", "j", "doc", "text")

    def link(table: pa.Table) -> pa.Table:
        docs = table["doc"].to_numpy()
        found = similar_links([shingles(t, shingle_words) for c in table["text"].chunks for t in texts(c)], percent)
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": docs[found[:, 0]], "b": docs[found[:, 1]]})

    return rows.groupBy("family", "i", "j").applyInArrow(link, "a long, b long")


ship_by_value(__name__)
