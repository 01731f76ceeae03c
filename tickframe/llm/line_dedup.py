"""Removing lines that many documents share, through a sharded minimal perfect hash.

Lines are known by a 128-bit hash.  Those found in enough documents are split
into shards; each shard gets a minimal perfect hash, which gives every line its
own slot in two arrays: a fingerprint, that tells strangers apart, and the
number of documents.  Documents look their lines up in these arrays, so no
line is ever joined.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe._workers import ship_by_value
from tickframe.llm.shared import pieces, saved, texts

SHARD_LINES = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)


def line_hash(line: bytes) -> bytes:
    """128-bit hash of a line without outer white space and with A-Z in lower case."""
    return xxhash.xxh3_128_digest(line.strip().lower())


def _keys(hashes) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys[:, 0] ^ (keys[:, 1] * np.uint64(2 * level + 1))) * _MIX
    return (mixed >> np.uint64(32)) % np.uint64(size)


def build_hash(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A minimal perfect hash of distinct ``keys`` and the position it gives to each.

    On each level, keys alone in their slot set its bit and the others go on
    to the next level.  A position is the number of set bits before the key's own.
    """
    levels, place, left, before = [], np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    while len(left):
        size = -(-max(64, 2 * len(left)) // 64) * 64
        slot = _slots(keys[left], len(levels), size).astype(np.int64)
        alone = np.bincount(slot, minlength=size) == 1
        placed = alone[slot]
        place[left[placed]] = before + (np.cumsum(alone) - 1)[slot[placed]]
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        before += int(alone.sum())
        left = left[~placed]
    return levels, place


def look_up(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Positions of ``keys``; strangers get any position, or -1."""
    place, left, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        slot = _slots(keys[left], level, 64 * len(bits))
        word, bit = (slot >> np.uint64(6)).astype(np.int64), slot & np.uint64(63)
        found = (bits[word] >> bit) & np.uint64(1) == 1
        under = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        place[left[found]] = before + ranks[word[found]] + under[found]
        left, before = left[~found], before + int(ranks[-1])
        if not len(left):
            break
    return place


def frequent_lines(documents: DataFrame, min_documents: int) -> DataFrame:
    """``(h1, h2, documents)`` for each non-empty line found in at least ``min_documents`` rows of ``documents(text)``."""

    def hashed(batches):
        for batch in pieces(batches):
            found = Counter()
            for text in texts(batch["text"]):
                found.update({line_hash(x) for x in (text or b"").split(b"\n") if x.strip()})
            keys = _keys(found).view(np.int64)
            yield pa.record_batch([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(found.values(), pa.int64())],
                                  names=["h1", "h2", "n"])

    return documents.select("text").mapInArrow(hashed, "h1 long, h2 long, n long").groupBy("h1", "h2").agg(
        F.sum("n").alias("documents")).where(F.col("documents") >= min_documents)


def line_index(lines: DataFrame) -> DataFrame:
    """The index of ``lines(h1, h2, documents)``: a row for each shard of about 65,536 lines."""
    lines = saved(lines, "line_counts")
    shards = max(1, -(-lines.count() // SHARD_LINES))

    def build(table: pa.Table) -> pa.Table:
        keys = np.stack([table["h1"].to_numpy(), table["h2"].to_numpy()], axis=1).view(np.uint64)
        levels, place = build_hash(keys)
        prints, counts = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32)
        prints[place] = keys[:, 1]
        counts[place] = np.minimum(table["documents"].to_numpy(), 2**32 - 1)
        return pa.table({"shard": [table["shard"][0].as_py()], "levels": [[x.tobytes() for x in levels]],
                         "fingerprints": [prints.tobytes()], "counts": [counts.tobytes()]},
                        schema=pa.schema([("shard", pa.int32()), ("levels", pa.list_(pa.binary())), ("fingerprints", pa.binary()), ("counts", pa.binary())]))

    dealt = lines.withColumn("shard", F.pmod("h1", F.lit(shards)).cast("int"))
    index = dealt.groupBy("shard").applyInArrow(build, "shard int, levels array<binary>, fingerprints binary, counts binary")
    return saved(index, "line_index").withColumn("shards", F.lit(shards))


def drop_frequent_lines(documents: DataFrame, min_documents: int = 10, max_index_bytes: int = 256 << 20) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` documents have.

    Returns ``(doc_id, text, n_lines, n_dropped, most_documents, kept_sha256)``
    for every row of ``documents(doc_id, text)``: the kept lines joined by
    newlines, the number of lines before and of lines dropped, the largest
    document count of a dropped line (0 if none), and the SHA-256 of the kept
    text.  Lines are compared without outer white space and with A-Z in lower
    case; empty lines always stay.  A NULL text is one empty line.  Further
    columns of ``documents`` come back as fields of the struct ``others``.

    Tasks get the index whole while it has at most ``max_index_bytes``.  A
    larger one is applied in parts of that size, one pass after the other.
    """
    index = line_index(frequent_lines(documents, min_documents))
    sizes = index.select("shard", "shards", (F.octet_length("fingerprints") * 2).alias("bytes")).orderBy("shard").collect()
    passes, room = [[]], max_index_bytes
    for row in sizes:
        if row["bytes"] > room and passes[-1]:
            passes.append([])
            room = max_index_bytes
        passes[-1].append(row["shard"])
        room -= row["bytes"]
    shards = sizes[0]["shards"] if sizes else 1
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    others = [F.struct(*[documents[c] for c in others]).alias("others")] if others else []
    out = documents.select("doc_id", "text", F.lit(-1).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"),
                           F.lit(0).cast("long").alias("most_documents"), F.lit("").alias("kept_sha256"), *others)
    for k, part in enumerate(passes):
        out = _without(out if k == 0 else saved(out, "line_pass"), index.where(F.col("shard").isin(part)), shards)
    return out


def _without(documents: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    part = {r["shard"]: ([np.frombuffer(x, np.uint64) for x in r["levels"]], np.frombuffer(r["fingerprints"], np.uint64),
                         np.frombuffer(r["counts"], np.uint32)) for r in index.collect()}
    shared = documents.sparkSession.sparkContext.broadcast(part)

    def counts(keys: np.ndarray) -> np.ndarray:
        out, shard = np.zeros(len(keys), np.int64), keys[:, 0].view(np.int64) % shards
        for s in np.unique(shard):
            if int(s) in shared.value:
                levels, prints, documents = shared.value[int(s)]
                own = np.nonzero(shard == s)[0]
                place = look_up(levels, keys[own])
                known = (place >= 0) & (prints[place] == keys[own, 1])
                out[own[known]] = documents[place[known]]
        return out

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lines = [(t or b"").split(b"\n") for t in texts(batch["text"])]
            found = counts(_keys(line_hash(x) for own in lines for x in own))
            rows, at = [], 0
            for own, before, dropped, most in zip(lines, *(batch[c].to_pylist() for c in ("n_lines", "n_dropped", "most_documents"))):
                n = found[at:at + len(own)]
                at += len(own)
                kept = b"\n".join(x for x, drop in zip(own, n) if not drop) if n.any() else b"\n".join(own)
                rows.append((kept, len(own) if before < 0 else before, dropped + int((n > 0).sum()), max(most, int(n.max())),
                             hashlib.sha256(kept).hexdigest()))
            kept, *rest = zip(*rows) if rows else [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.record_batch([batch["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), *map(pa.array, rest, kinds),
                                   *batch.columns[6:]], names=batch.schema.names)

    return documents.mapInArrow(apply, documents.schema)


ship_by_value(__name__)
