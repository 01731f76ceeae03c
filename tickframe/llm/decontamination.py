"""Finding benchmark passages in documents: whole items or large parts of them, also with edits.

Each item is cut into overlapping windows of 64 to 127 bytes.  By the q-gram lemma, a
passage within ``k`` edits of a window of ``n`` bytes shares at least
``n + 1 - q - k * q`` runs of ``q`` bytes with it, all on nearby diagonals (position in the
document minus position in the item).  So shared runs are counted in overlapping bands of
diagonals, and only bands that reach the bound are aligned with the window.  Windows
found next to each other make up the passage.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe._workers import ship_by_value
from tickframe.llm.shared import pieces, texts, words

Q = 8
BAND = 32
WINDOW = 64  # bytes of a window at least; shorter items are one window
STEPS = 4  # windows start at every fourth of their length
MOST_EDITS = 0.1  # share of edits that runs of 8 bytes can still filter
PIECE = 1 << 16  # bytes of a text that are searched at a time, and shared runs that are counted at a time if it can be cut further
PAIRS = 1 << 20
_TABLE_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)
_RULER = re.compile(rb"(.{1,4}?)\1{8,}", re.DOTALL)


def normalised(text: bytes | None) -> bytes:
    """Words joined by single spaces, with A-Z in lower case; one to four bytes that repeat more than eight times, as in ruler lines, do so eight times."""
    text = b" ".join(words(text))
    return _RULER.sub(lambda ruler: ruler[1] * 8, text) if may_have_ruler(text) else text


def may_have_ruler(text: bytes) -> bool:
    """Whether one to four bytes may repeat more than eight times: the runs at both ends of such a stretch equal the next ones."""
    runs = grams(text)
    for k in range(1, 5):
        same, far = runs[k:] == runs[:-k], 8 * (k - 1)
        if np.any(same[far:] & same[:len(same) - far] if len(same) > far else False):
            return True
    return False


def grams(text: bytes) -> np.ndarray:
    """Hashes of all runs of 8 bytes, by position."""
    out = np.empty(max(0, len(text) - Q + 1), np.uint64)
    for k in range(min(Q, len(out))):
        out[k::Q] = np.frombuffer(text, np.uint64, (len(text) - k) // Q, k)
    return out * _MIX


@dataclass
class Items:
    """An index of benchmark items: their windows, and all their runs, sorted by hash.

    Windows are numbered through all items by the step they start at; ``starts`` and ``ends`` are
    places in the item.  The last steps of an item start no window and need more runs than there are.
    """

    ids: list
    texts: list[bytes]
    edits: float
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    hashes: np.ndarray
    steps: np.ndarray
    places: np.ndarray
    table: np.ndarray
    least: int


def index_items(items: list[tuple[int, bytes]], edits: float) -> Items:
    """Index ``(item_id, text)`` rows; a window of n bytes may have ``edits * n`` edits."""
    if not 0 <= edits <= MOST_EDITS:
        raise ValueError(f"edits must be a share from 0 to {MOST_EDITS}, not {edits}")
    items = [(i, t) for i, t in ((i, normalised(t)) for i, t in items) if t]
    none = np.zeros(0, np.int64)
    owners, starts, ends, steps, found = [none], [none], [none], [none], [np.zeros(0, np.uint64)]
    first = 0
    for k, (_, text) in enumerate(items):
        n = STEPS * max(1, len(text) // WINDOW)
        cuts = np.arange(n + 1) * len(text) // n
        hashes = grams(text)
        owners.append(np.full(n, k))
        starts.append(cuts[:-1])
        ends.append(np.concatenate([cuts[STEPS:], np.full(STEPS - 1, -1)]))
        steps.append(first + np.searchsorted(cuts, np.arange(len(hashes)), "right") - 1)
        found.append(hashes)
        first += n
    owners, starts, ends, steps, hashes = map(np.concatenate, (owners, starts, ends, steps, found))
    sizes = ends - starts
    budgets = np.maximum(0, np.minimum((edits * sizes + 1e-9).astype(np.int64), (sizes - Q) // Q))
    needed = np.where(ends < 0, np.iinfo(np.int64).max, sizes + 1 - Q - budgets * Q)
    places = np.concatenate([none, *[np.arange(len(x)) for x in found[1:]]])
    order = np.argsort(hashes, kind="stable")
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[hashes >> np.uint64(64 - _TABLE_BITS)] = True
    return Items([i for i, _ in items], [t for _, t in items], edits, owners, starts, ends, budgets, needed,
                 hashes[order], steps[order].astype(np.int32), places[order].astype(np.int32), table, max(1, int(needed.min(initial=1 << 60))))


def align(item: bytes, region: bytes, budget: int) -> tuple[int, int] | None:
    """The fewest edits that turn ``item`` into a part of ``region``, and where that part ends; None beyond ``budget``."""
    at = region.find(item)
    if at >= 0:
        return 0, at + len(item)
    width = len(region) - len(item) + 2 * budget + 1  # diagonals -budget to len(region) - len(item) + budget
    if width <= 0:
        return None
    far, steps = len(item) + len(region), np.arange(width)
    padded = np.full(len(item) + width + budget, -1, np.int16)
    padded[budget:budget + len(region)] = np.frombuffer(region, np.uint8)[:len(padded) - budget]
    # cost[d]: item[:i] against a part of region that ends at i + d - budget
    ends = steps - budget
    cost = np.where((ends >= 0) & (ends <= len(region)), 0, far)
    for i, letter in enumerate(item, 1):
        changed = cost + (padded[i - 1:i - 1 + width] != letter)
        dropped = np.append(cost[1:], far) + 1
        cost = np.minimum(changed, dropped)
        ends += 1
        cost[(ends < 0) | (ends > len(region))] = far
        cost = np.minimum.accumulate(cost - steps) + steps
        cost[(ends < 0) | (ends > len(region))] = far
    best = int(cost.argmin())
    return (int(cost[best]), int(ends[best])) if cost[best] <= budget else None


def likely_bands(text: bytes, low: int, high: int, index: Items) -> Iterator[tuple[int, int]]:
    """``(window, band)`` with enough shared runs in ``text[low:high]``; a text with very many is cut into overlapping halves."""
    hashes = grams(text[low:high])
    at = np.flatnonzero(index.table[hashes >> np.uint64(64 - _TABLE_BITS)])
    first = np.searchsorted(index.hashes, hashes[at])
    count = np.searchsorted(index.hashes, hashes[at], "right") - first
    pairs, overlap = int(count.sum()), 4 * WINDOW  # more than a window and its edits
    if high - low > PIECE or (pairs > PAIRS and high - low > 4 * overlap):
        middle = (low + high) // 2
        yield from likely_bands(text, low, middle + overlap // 2, index)
        yield from likely_bands(text, middle - overlap // 2, high, index)
        return
    if not pairs:
        return
    hit = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(pairs)
    place, step = index.places[hit], index.steps[hit]
    diagonal, keys, places = np.repeat(at + low, count) - place, [], []
    # A window's band has no more runs than the band of its whole item, and few items have enough there.
    bands = (index.owners[step] << 32) + diagonal // BAND + (1 << 31)
    found, shared = np.unique(bands, return_counts=True)
    near = np.append((found[1:] == found[:-1] + 1) * shared[1:], 0)  # a band reaches into the next one
    enough = found[shared + near >= index.least]
    if not len(enough):
        return
    kept = np.isin(bands, enough) | np.isin(bands - 1, enough)
    place, step, diagonal = place[kept], step[kept], diagonal[kept]
    for back in range(STEPS):  # the windows that the run is in
        window = np.maximum(step - back, 0)
        inside = (step >= back) & (index.ends[window] >= place + Q) & (index.starts[window] <= place)
        window, own = window[inside].astype(np.int64), diagonal[inside]
        over = own % BAND < index.budgets[window]  # bands overlap by the budget
        keys += [(window << 32) + own // BAND + (1 << 31), (window[over] << 32) + own[over] // BAND - 1 + (1 << 31)]
        places += [place[inside], place[inside][over]]
    keys, places = np.concatenate(keys), np.concatenate(places)
    found, inverse, shared = np.unique(keys, return_inverse=True, return_counts=True)
    likely = (shared >= index.needed[found >> 32])[inverse]
    # A place of the item counts once, however often its run is repeated near by.
    keys, places = keys[likely], places[likely]
    order = np.lexsort((places, keys))
    keys, places = keys[order], places[order]
    keys, shared = np.unique(keys[(np.diff(keys, prepend=-1) != 0) | (np.diff(places, prepend=-1) != 0)], return_counts=True)
    for key in keys[shared >= index.needed[keys >> 32]].tolist():
        yield key >> 32, (key & ((1 << 32) - 1)) - (1 << 31)


def find_windows(text: bytes, index: Items) -> tuple[dict[int, list[tuple[int, int, int, int]]], dict[int, int]]:
    """For each item, the ``(start, end, window, edits)`` of its windows found in a normalised text, with an approximate start after edits.

    Items that the text has as they are come apart, with their place only.
    """
    found: dict[int, set] = {}
    whole: dict[int, int] = {}  # where each item stands as it is, or -1
    last: dict[int, int] = {}  # where each window was found last; its bands come in order
    for w in np.flatnonzero(index.needed < 1).tolist():  # shorter than a run
        at = text.find(index.texts[index.owners[w]])
        if at >= 0:
            found.setdefault(int(index.owners[w]), set()).add((at, at + int(index.ends[w]), w, 0))
    for w, band in likely_bands(text, 0, len(text), index):
        k, low, high, budget = int(index.owners[w]), int(index.starts[w]), int(index.ends[w]), int(index.budgets[w])
        if k not in whole:
            whole[k] = text.find(index.texts[k])
        if whole[k] >= 0:  # no passage can be better
            continue
        start = max(0, band * BAND + low - budget)
        if last.get(w, -1) >= start:  # found in the band before
            continue
        match = align(index.texts[k][low:high], text[start:(band + 1) * BAND + 2 * budget + high], budget)
        if match:
            end = start + match[1]
            last[w] = end - high + low
            found.setdefault(k, set()).add((max(0, end - high + low), end, w, match[0]))
    return {k: sorted(x) for k, x in found.items()}, {k: at for k, at in whole.items() if at >= 0}


def find_items(text: bytes, index: Items) -> Iterator[tuple[int, int, float, int, int]]:
    """``(item, edits, share, start, end)`` for the passage with most of each item found in a normalised text."""
    found, whole = find_windows(text, index)
    for k, at in whole.items():
        yield k, 0, 1.0, at, at + len(index.texts[k])
    for k, windows in found.items():
        item, chains = index.texts[k], []
        for start, end, w, edits in windows:
            low, high = int(index.starts[w]), int(index.ends[w])
            if chains and start <= chains[-1][1] and chains[-1][2] <= low <= chains[-1][3]:
                before = chains[-1]
                chains[-1] = (before[0], max(before[1], end), before[2], max(before[3], high), before[4] + edits)
            else:
                chains.append((start, end, low, high, edits))
        start, end, low, high, edits = max(chains, key=lambda x: (x[3] - x[2], -x[4]))
        for first, last, budget in ((0, len(item), int(index.edits * len(item) + 1e-9)), (low, high, edits)):
            region = max(0, start - low + first - budget)
            match = align(item[first:last], text[region:end + last - high + budget], budget)
            if match:
                end, edits = region + match[1], match[0]
                start, low, high = max(0, end - last + first), first, last
                break
        yield k, edits, (high - low) / len(item), start, end


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, edits: float = 0.1, block_bytes: int = 8 << 20) -> DataFrame:
    """``(doc_id, item_id, edits, share, start, passage)`` for each benchmark item that a document has, whole or in part.

    ``documents(doc_id, text)`` are searched whole for every text of
    ``benchmark(item_id, text)``; both are compared with A-Z in lower case,
    white space runs as one space and ruler lines shortened.

    An item is found with up to ``edits`` of its bytes edited (0.1 at most), and so is
    each part of 160 bytes or more, or half of an item of 192 bytes or more, copied as it is.
    ``share`` is how much of the item the passage has, ``edits`` how many
    edits part them, and ``start`` its byte position in the document so normalised.  An item
    is reported once for each document row, by the passage with most of it.  Items under
    32 bytes may have one edit less, those under 16 none; NULL and blank items match nothing.

    The items are taken in blocks of about ``block_bytes``, each of which all
    documents are searched for, so a benchmark of any size fits into memory.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    out = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        found = _search(documents, index_items([(r[0], r[1].encode()) for r in block], edits))
        out = found if out is None else out.union(found)
    return out


def _search(documents: DataFrame, index: Items) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index))

    def search(batches):
        index = pickle.loads(shared.value)
        for batch in pieces(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), map(normalised, texts(batch["text"]))):
                rows += [(doc, index.ids[k], edits, share, start, text[start:end].decode("utf-8", "replace"))
                         for k, edits, share, start, end in find_items(text, index)]
            columns = zip(*rows) if rows else [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.string()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=["doc_id", "item_id", "edits", "share", "start", "passage"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, edits int, share double, start long, passage string")


ship_by_value(__name__)
