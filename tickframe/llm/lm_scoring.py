"""Log probabilities of texts under a log-bilinear language model.

The model predicts a word from the two before it: their vectors are mapped and
added.  Every word that the corpus has often enough has a vector of its own and
a leaf of its own in a binary tree, so the vocabulary grows with the corpus.
At each node of the tree the context decides between left and right, so a word costs
as many decisions as its leaf is deep, and the probabilities of all words sum to one.
Words with the same ending are neighbours in the tree, and frequent ones are near
its root.  Rarer words share a leaf by their last two bytes, within which a
word's share follows from its count.

Training is by noise-contrastive estimation: at each node the model learns to tell the
decisions of the corpus from ones made by word counts alone.  Their effect is known
exactly from the counts, so none are drawn.

The tables have at most ``MAX_WORDS`` words, which bounds what tasks and driver hold: some 140 bytes a word in a task
that learns, 150 MB in all, and a look-up table of the words while a batch is read.  A larger corpus has the most frequent words in the tables.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe._workers import ship_by_value
from tickframe.llm.shared import pieces, saved, split_texts

END = b""  # a token of its own after the last word
MIN_COUNT = 5  # of a word with a vector of its own
MAX_WORDS = 1 << 20  # with a vector of their own
NOISE = 2  # decisions by word counts for each one of the corpus
TASK_TOKENS = 10_000_000  # tokens that a task learns from; with more, tasks send fewer tables
GROUPS, SIZE = 64, 8  # groups of rarer words, length of a vector
BATCH, RATE = 8192, 0.1
TIERS, LEVELS = 2, 5  # of the upper tree: blocks of so many levels, whose nodes are multiplied at once with all contexts that pass them
BLOCK = 512  # rows of a table that are averaged together


def tokens(column: pa.Array) -> pa.ListArray:
    """The tokens of each text: its words with A-Z in lower case, and one end."""
    return split_texts(pc.ascii_lower(column)).cast(pa.list_(pa.binary()))


def token_counts(documents: DataFrame) -> DataFrame:
    """``(token, n)`` for all distinct tokens of ``documents(text)``: the words, and one end for each row."""

    def count(batches):
        for batch in batches:
            found = tokens(batch["text"]).flatten().value_counts()
            yield pa.record_batch(found.flatten(), names=["token", "n"])

    return documents.select("text").mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Words with their counts in the order of their leaves, the tree over them and the groups of rarer words, and the totals of the corpus.

    Leaves are numbered from left to right, words first.  Node ``m`` parts the leaves below ``m`` from the others;
    ``children`` has the next node on either side, or 0 for a leaf, and ``odds`` the log odds of the right side by counts.
    """

    words: pa.Array
    counts: np.ndarray
    group_sizes: np.ndarray
    root: int
    children: np.ndarray
    odds: np.ndarray
    tokens: int
    distinct: int

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Leaves of all tokens, the token count of each text, and its rarer words."""
        found = tokens(column)
        lengths, flat = found.value_lengths().to_numpy().astype(np.int64), found.flatten()
        leaves = pc.index_in(flat, self.words).fill_null(-1).to_numpy().copy()
        rarer = np.flatnonzero(leaves < 0)
        others = flat.take(pa.array(rarer))
        endings = pc.binary_slice(others, -2).dictionary_encode()
        groups = np.array([group(x) for x in endings.dictionary.to_pylist()], np.int32)
        leaves[rarer] = len(self.words) + groups[endings.indices.to_numpy()]
        ends = np.searchsorted(rarer, np.concatenate([[0], np.cumsum(lengths)]))
        return leaves, lengths, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)


def group(word: bytes) -> int:
    return crc32(word[-2:]) % GROUPS


def tree(weights: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Root, children and log odds of a binary tree over leaves in this order, each node parting their weight about evenly."""
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    children, odds = np.zeros((2, len(weights)), np.int32), np.zeros(len(weights), np.float32)
    low, high, parent, side = np.array([0]), np.array([len(weights)]), np.array([0]), np.array([0])
    while len(low):
        node = np.clip(np.searchsorted(sums, (sums[low] + sums[high]) / 2), low + 1, high - 1)
        children[side, parent] = node
        odds[node] = np.log((sums[high] - sums[node]) / (sums[node] - sums[low]))
        low, high = np.concatenate([low, node]), np.concatenate([node, high])
        parent, side = np.concatenate([node, node]), np.repeat([0, 1], len(node))
        inner = high - low > 1
        low, high, parent, side = low[inner], high[inner], parent[inner], side[inner]
    root = int(children[0, 0])
    children[:, 0] = 0
    return root, children, odds


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words of ``counts(token, n)``, in the order of their endings, and totals over all.

    They have ``MIN_COUNT`` occurrences, or that times the least power of two that leaves at most ``MAX_WORDS`` of them.
    """
    power = F.floor(F.log2(F.col("n") / MIN_COUNT)).cast("int")
    least, kept = MIN_COUNT, 0
    for level, n in sorted(counts.where(F.col("n") >= MIN_COUNT).groupBy(power).count().collect(), reverse=True):
        kept += n
        if kept > MAX_WORDS:
            least = MIN_COUNT << (level + 1)
            break
    own = (F.col("n") >= least) | (F.octet_length("token") == 0)
    known = counts.where(own).toArrow()
    numbers = {END: 0} | dict(zip(known["token"].to_pylist(), known["n"].to_pylist()))
    found = sorted(numbers, key=lambda x: x[::-1])  # the end comes first
    n = np.array([numbers[x] for x in found], np.int64)
    rest, kinds = np.zeros(GROUPS, np.int64), np.zeros(GROUPS, np.int64)
    for g, total, distinct in counts.where(~own).groupBy(F.expr(f"pmod(crc32(substring(token, -2, 2)), {GROUPS})").cast("int")).agg(
            F.sum("n"), F.count("*")).collect():
        rest[g], kinds[g] = total, distinct
    return Vocabulary(pa.array(found, pa.binary()), n, rest + kinds + 1, *tree(np.concatenate([n, rest]) + 1.0),
                      int(n.sum() + rest.sum()), int((n > 0).sum() + kinds.sum()))


def contexts(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token and the one before that; before a text, all are its end."""
    before = np.concatenate([[0], leaves[:-1]])
    further = np.concatenate([[0], before[:-1]])
    return before, np.where(before == 0, 0, further)


def start(vocab: Vocabulary) -> dict[str, np.ndarray]:
    """Small random vectors, and nodes that decide by counts alone; their last column is the bias."""
    context = np.random.default_rng(11).standard_normal((len(vocab.odds), SIZE), np.float32) * np.float32(0.1)
    node = np.zeros((len(vocab.odds), SIZE + 1), np.float32)
    node[:, SIZE] = vocab.odds
    return {"context": context, "near": np.eye(SIZE, dtype=np.float32), "far": np.eye(SIZE, dtype=np.float32) / 2, "node": node}


def guesses(model: dict[str, np.ndarray], near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """What each context tells of the next word, with a 1 for the bias."""
    guess = model["context"].take(near, axis=0) @ model["near"] + model["context"].take(far, axis=0) @ model["far"]
    return np.concatenate([guess, np.ones((len(guess), 1), np.float32)], axis=1)


def descend(vocab: Vocabulary, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each level of the tree, the sorted ``leaves`` below its nodes (by position), their nodes and whether they are to the right."""
    live, node, children = np.arange(len(leaves)), np.full(len(leaves), vocab.root), vocab.children.ravel()
    while len(live):
        right = leaves >= node
        yield live, node, right
        node = children.take(node + right * len(vocab.odds))
        if not node.all():
            inner = np.flatnonzero(node)
            live, node, leaves = live.take(inner), node.take(inner), leaves.take(inner)


class UpperTree:
    """The nodes near the root in tiers of blocks.  A block is a subtree of ``LEVELS`` levels, passed by the words between two borders."""

    def __init__(self, vocab: Vocabulary):
        self.tiers, self.column = [], np.zeros(len(vocab.odds), np.int32)  # column: the place of each node in its block
        roots, borders = np.array([vocab.root]), np.array([0, len(vocab.odds)])
        for _ in range(TIERS):
            at, blocks, below = np.searchsorted(borders, roots), [], []
            for root in roots:
                level, found = np.array([root]), []
                for _ in range(LEVELS):
                    found.append(level)
                    level = vocab.children[:, level].ravel()
                    level = level[level > 0]
                blocks.append(np.concatenate(found))
                below.append(level)
                self.column[blocks[-1]] = np.arange(len(blocks[-1]))
            self.tiers.append((borders[[at - 1, at]], blocks))
            roots, borders = np.sort(np.concatenate(below)), np.sort(np.concatenate([borders, *blocks]))
            if not len(roots):
                break

    def passed(self, tier: int, leaves: np.ndarray) -> list[tuple[slice, np.ndarray]]:
        """The part of the sorted ``leaves`` that passes each block, and the nodes of the block."""
        borders, blocks = self.tiers[tier]
        return [(slice(low, high), nodes) for low, high, nodes in zip(*np.searchsorted(leaves, borders).tolist(), blocks) if low < high]

    def places(self, live: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Where the decision of each word at its node stands in a table with a row for each word and a column for each node of a block."""
        return (live << LEVELS) + self.column.take(node)


def block_odds(table: np.ndarray, guess: np.ndarray, passed: list[tuple[slice, np.ndarray]]) -> np.ndarray:
    """The log odds of going right for each context at all nodes of its block."""
    odds = np.zeros((len(guess), 1 << LEVELS), np.float32)
    for part, nodes in passed:
        np.matmul(guess[part], table[nodes].T, out=odds[part, :len(nodes)])
    return odds.ravel()


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def contrast(odds: np.ndarray, noise: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The slope of noise-contrastive estimation for the log ``odds`` of going right, as expected over all noise.

    ``right`` has the decisions of the corpus, ``noise`` how many of the ``NOISE`` ones for each go right on average.
    """
    p = chance(odds)
    left, other = 1 - p, NOISE - noise
    # How surely a decision to either side is noise, weighted by the chance of the other side.
    return (right - p) * (left * noise / (p + noise) + p * other / (left + other))


def sums(places: np.ndarray, weights: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` places, the sum of its ``rows`` times their weights."""
    out = np.empty((count, rows.shape[1]), np.float32)
    for k in range(rows.shape[1]):
        out[:, k] = np.bincount(places, weights * rows[:, k], count)
    return out


class Trainer:
    """Steps that tell the corpus from noise, with a learning rate for each row of the tables."""

    def __init__(self, vocab: Vocabulary):
        self.vocab, self.model = vocab, start(vocab)
        self.past = {k: np.full(len(v), 1e-2, np.float32) for k, v in self.model.items()}
        self.seen, self.before = np.zeros((2, len(vocab.odds)))  # how often each leaf came, and how often it was in a context
        self.noise, self.upper = NOISE * chance(vocab.odds), UpperTree(vocab)

    def _move(self, name: str, rows: np.ndarray, slope: np.ndarray) -> None:
        past = self.past[name].take(rows) + np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
        self.past[name][rows] = past
        self.model[name][rows] = self.model[name].take(rows, axis=0) + (RATE / np.sqrt(past))[:, None] * slope

    def learn(self, leaves: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        m, steps, every = self.model, -(-len(leaves) // BATCH), np.arange(SIZE)
        self.seen += np.bincount(leaves, minlength=len(self.seen))
        self.before += np.bincount(near, minlength=len(self.seen)) + np.bincount(far, minlength=len(self.seen))
        for k in range(steps):
            order = np.argsort(leaves[k::steps])
            word, a, b = leaves[k::steps][order], near[k::steps][order], far[k::steps][order]
            guess, slope = guesses(m, a, b), np.zeros((len(word), SIZE), np.float32)
            levels = descend(self.vocab, word)
            for tier in range(len(self.upper.tiers)):
                passed = self.upper.passed(tier, word)
                odds = block_odds(m["node"], guess, passed)
                misses = np.zeros((len(word), 1 << LEVELS), np.float32)
                for live, node, right in islice(levels, LEVELS):
                    place = self.upper.places(live, node)
                    misses.ravel()[place] = contrast(odds.take(place), self.noise.take(node), right)
                slopes = []
                for part, nodes in passed:
                    miss = misses[part, :len(nodes)]
                    slope[part] += miss @ m["node"][nodes, :SIZE]
                    slopes.append(miss.T @ guess[part])
                nodes = np.concatenate([nodes for _, nodes in passed])
                self._move("node", nodes, np.concatenate(slopes))
            lower = list(levels)
            if lower:
                live, node, right = map(np.concatenate, zip(*lower))
                new = np.diff(node, prepend=-1) != 0
                nodes, place = node[new], np.cumsum(new) - 1
                own, weights = guess.take(live, axis=0), m["node"].take(nodes, axis=0).take(place, axis=0)
                miss = contrast(np.einsum("ij,ij->i", own, weights), self.noise.take(nodes).take(place), right)
                slope += sums(live, miss, weights[:, :SIZE], len(word))
                self._move("node", nodes, sums(place, miss, own, len(nodes)))
            va, vb = m["context"].take(a, axis=0), m["context"].take(b, axis=0)
            slopes = np.concatenate([slope @ m["near"].T, slope @ m["far"].T])
            self._move("near", every, va.T @ slope)
            self._move("far", every, vb.T @ slope)
            rows, place = np.unique(np.concatenate([a, b]), return_inverse=True)
            self._move("context", rows, sums(place, np.float32(1), slopes, len(rows)))

    def times(self) -> dict[str, np.ndarray]:
        """How many tokens each row of the tables learned from."""
        node = np.zeros_like(self.seen)
        for live, nodes, _ in descend(self.vocab, np.arange(len(node))):
            node += np.bincount(nodes, self.seen.take(live), len(node))
        every = np.full(SIZE, self.seen.sum())
        return {"context": self.before, "near": every, "far": every, "node": node}

    def learned(self) -> Iterator[tuple[str, int, bytes, bytes, bytes]]:
        """``(name, block, rows, times, weights)`` for the rows that learned something, with weights at half precision to shuffle less."""
        for name, times in self.times().items():
            times = times.astype(np.float32)
            rows = np.flatnonzero(times)
            for part in np.split(rows, np.flatnonzero(np.diff(rows // BLOCK)) + 1) if len(rows) else []:
                yield name, int(part[0]) // BLOCK, (part % BLOCK).astype(np.int16).tobytes(), times[part].tobytes(), self.model[name][part].astype(np.float16).tobytes()


LEARNED = pa.schema([("name", pa.string()), ("block", pa.int64()), ("rows", pa.binary()), ("times", pa.binary()), ("weights", pa.binary())])


def _average(table: pa.Table) -> pa.Table:
    """One row for all of a block: the mean of each row's weights by the tokens it learned from."""
    times, total = np.zeros(BLOCK), None
    for rows, n, weights in zip(*(table[c].to_pylist() for c in ("rows", "times", "weights"))):
        rows, n = np.frombuffer(rows, np.int16), np.frombuffer(n, np.float32).astype(float)
        weights = np.frombuffer(weights, np.float16).reshape(len(rows), -1)
        total = np.zeros((BLOCK, weights.shape[1])) if total is None else total
        times[rows] += n
        total[rows] += n[:, None] * weights
    rows = np.flatnonzero(times)
    return pa.Table.from_pylist([{"name": table["name"][0].as_py(), "block": table["block"][0].as_py(), "rows": rows.astype(np.int16).tobytes(),
                                  "times": times[rows].astype(np.float32).tobytes(), "weights": (total[rows] / times[rows, None]).astype(np.float16).tobytes()}], LEARNED)


def train(documents: DataFrame, vocab: Vocabulary) -> dict[str, np.ndarray]:
    """Train on all ``documents(text)``: each task learns from its own part, and each row of the tables is averaged over the tasks that met it."""
    shared = documents.sparkSession.sparkContext.broadcast(cloudpickle.dumps(vocab))

    def learn(batches):
        trainer = Trainer(pickle.loads(shared.value))
        for batch in pieces(batches):
            leaves, _, _ = trainer.vocab.encode(batch["text"])
            trainer.learn(leaves, *contexts(leaves))
        found = trainer.learned()
        while part := [x for x, _ in zip(found, range(256))]:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part), LEARNED.types)], schema=LEARNED)

    schema = "name string, block long, rows binary, times binary, weights binary"
    parts = documents.select("text").coalesce(1 + vocab.tokens // TASK_TOKENS).mapInArrow(learn, schema)
    model = start(vocab)
    for name, block, rows, _, weights in parts.groupBy("name", "block").applyInArrow(_average, schema).toLocalIterator():
        rows = np.frombuffer(rows, np.int16).astype(np.int64) + block * BLOCK
        model[name][rows] = np.frombuffer(weights, np.float16).reshape(len(rows), -1)
    return model


def log_chances(model: dict[str, np.ndarray], vocab: Vocabulary, leaves: np.ndarray) -> np.ndarray:
    """ln P of each token's leaf after the two tokens before it."""
    near, far = contexts(leaves)
    upper, out = UpperTree(vocab), np.zeros(len(leaves))
    for at in range(0, len(leaves), BATCH):
        order = at + np.argsort(leaves[at:at + BATCH])
        word, guess, found = leaves[order], guesses(model, near[order], far[order]), np.zeros(len(order), np.float32)
        for level, (live, node, right) in enumerate(descend(vocab, word)):
            tier, first = divmod(level, LEVELS)
            if tier < len(upper.tiers):
                block = block if first else block_odds(model["node"], guess, upper.passed(tier, word))
                odds = block.take(upper.places(live, node))
            else:
                odds = np.einsum("ij,ij->i", guess.take(live, axis=0), model["node"].take(node, axis=0))
            found[live] -= np.log(1 + np.exp(np.clip(np.where(right, -odds, odds), -80, 80)))
        out[order] = found
    return out


def language_scores(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``documents(doc_id, text)``.

    Learns from the ``text`` of all rows of ``training``.  Tokens are words, in lower case
    for A-Z, and one end for each text; NULL is an empty text.  ``n_known`` counts
    tokens seen in training.  ``base_score`` is the log10 probability by word counts
    alone, with one added to each; ``score`` is that of the model.
    """
    counts = saved(token_counts(training), "token_counts")
    vocab = vocabulary(counts)
    shared = documents.sparkSession.sparkContext.broadcast(cloudpickle.dumps((vocab, train(training, vocab))))

    def score(batches):
        vocab, model = pickle.loads(shared.value)
        counts = np.concatenate([vocab.counts, np.zeros(GROUPS, np.int64)])
        logs, sizes = np.log10(counts + 1.0), np.concatenate([np.zeros(len(vocab.counts)), np.log10(vocab.group_sizes)])
        for batch in pieces(batches):
            leaves, lengths, others = vocab.encode(batch["text"])
            chances = log_chances(model, vocab, leaves) / np.log(10) - sizes[leaves]
            at = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
            total = lambda x: pa.array(np.add.reduceat(x, at) if len(at) else x)
            yield pa.record_batch([batch["doc_id"], pa.array(lengths), total((counts[leaves] > 0).astype(np.int64)), total(logs[leaves]), total(chances), others],
                                  names=["doc_id", "n_tokens", "known", "seen", "model", "others"])

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, known long, seen double, model double, others array<binary>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rest = scored.select("row", F.explode("others").alias("token")).groupBy("row", "token").agg(F.count("*").alias("times"))
    rest = rest.join(counts, "token").groupBy("row").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more_seen"))
    more, more_seen = F.coalesce("more", F.lit(0)), F.coalesce("more_seen", F.lit(0.0))
    spread = float(np.log10(vocab.tokens + vocab.distinct + 1))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + more).alias("n_known"), F.lit(vocab.tokens).cast("long").alias("train_tokens"),
        (F.col("seen") + more_seen - F.col("n_tokens") * spread).alias("base_score"), (F.col("model") + more_seen).alias("score"))


ship_by_value(__name__)
