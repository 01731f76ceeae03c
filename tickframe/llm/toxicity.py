"""Toxicity scores from a logistic regression over hashed word n-grams and skip-grams.

The model is trained by FTRL-proximal descent: every weight has its own
learning rate, and the L1 penalty leaves most weights at exactly zero, so the
rest is a small table that each task gets whole.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe._workers import ship_by_value
from tickframe.llm.shared import pieces, texts

# Hashed features: word, pair of neighbours, pair with one word between.
FEATURE_BITS = 20
# Punctuation parts words, so "word." and "word" are one feature.
_SPACED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def features(text: bytes | None) -> np.ndarray:
    """The hashed features of a text, in text order and with repeats."""
    found = text.lower().translate(_SPACED).split() if text else []
    h = np.fromiter(map(crc32, found), np.uint32, len(found))
    pairs = h[:-1] * np.uint32(0x9E3779B1) + h[1:] * np.uint32(0x85EBCA77)
    skips = h[:-2] * np.uint32(0xC2B2AE3D) + h[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([h * np.uint32(0x165667B1), pairs, skips]) >> np.uint32(32 - FEATURE_BITS)


def fit(rows, epochs: int = 5, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0):
    """Weights ``(feature ids, values, bias)`` from ``(features, label)`` rows, by FTRL-proximal descent.

    Steps for the rarer label are longer, by the root of how much rarer it is.
    """
    toxic = sum(label for _, label in rows)
    lift = ((len(rows) - toxic) / toxic) ** 0.5 if 0 < toxic < len(rows) else 1.0
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    weights = lambda i: np.where(np.abs(z[i]) <= l1, 0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))
    for _ in range(epochs):
        for found, label in rows:
            i = np.append(found, size - 1)  # the last one is the bias
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * (lift if label else 1 / lift)
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = weights(np.arange(size))
    kept = np.nonzero(w[:-1])[0].astype(np.int32)
    return kept, w[kept], float(w[-1])


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 12_000):
    """Fit the model on labelled documents.

    ``documents(doc_id, text)``, ``labels(doc_id, label)`` with label 0 or 1;
    other labels and NULLs are left out.  At most ``max_rows`` labelled
    documents are used, half of them for each label, those with the smallest
    hashed ids, so training takes the same time and memory for any corpus.  Without labels every score is 0.5.
    """
    known = labels.toDF("doc_id", "label").where("doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    some = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2) for k in (0, 1)]
    chosen = some[0].union(some[1])

    def featurise(batches):
        for batch in pieces(batches):
            found = [np.unique(features(t)).astype(np.int32) for t in texts(batch["text"])]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            values = np.concatenate(found) if found else np.zeros(0, np.int32)
            yield pa.record_batch([batch["doc_id"], batch["label"], pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                                  names=["doc_id", "label", "features"])

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.col("label").cast("int").alias("label"), "text").mapInArrow(
        featurise, "doc_id long, label int, features array<int>").toArrow()
    order = np.argsort([crc32(b"%d" % i) for i in rows["doc_id"].to_pylist()], kind="stable")
    found, label = rows["features"].combine_chunks(), rows["label"].to_pylist()
    return fit([(found[int(i)].values.to_numpy(), label[i]) for i in order])


def toxicity_scores(documents: DataFrame, model) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``documents(doc_id, text)``.

    The score is the probability of a toxic text, from the whole text; an empty
    or NULL text gets the model's bias alone.  ``predicted`` is 1 from 0.5 on.
    """
    ids, values, bias = model
    weights = documents.sparkSession.sparkContext.broadcast((ids, values.astype(np.float32)))

    def score(batches):
        ids, values = weights.value
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[ids] = values
        for batch in pieces(batches):
            sums = []
            for text in texts(batch["text"]):
                found = features(text)
                found = np.unique(found[table[found] != 0])
                sums.append(bias + float(table[found].sum(dtype=np.float64)))
            p = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -35, 35)))
            yield pa.record_batch([batch["doc_id"], pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                                  names=["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


ship_by_value(__name__)
