"""Document operators on small rows: against brute force, planted cases and odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from math import comb, log10

import numpy as np
import pyarrow as pa
import pytest

from tickframe.llm import decontamination, line_dedup, lm_scoring, near_dedup
from tickframe.llm.components import connected_components
from tickframe.llm.lm_scoring import language_scores
from tickframe.llm.mixing import mixing_rates
from tickframe.llm.shared import split_texts
from tickframe.llm.toxicity import toxicity_scores, train

DOCS = "doc_id long, text string"
# Rows that every operator has to take: no text, an empty one, blanks, and ids or texts that repeat.
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "one"), (904, "one")]


@pytest.fixture(scope="module")
def prose():
    """Made-up documents, some of them copies with a few words changed."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    rows = [[rng.choice(words) for _ in range(rng.randrange(5, 120))] for _ in range(60)]
    for k in range(60):
        copy = list(rng.choice(rows[:20]))
        for _ in range(rng.randrange(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append(copy)
    return [(k, " ".join(x)) for k, x in enumerate(rows)]


def test_components_follow_long_chains(spark):
    chain = [(k, k + 1) for k in range(1, 40)] + [(100, 102), (101, 102), (7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {k: 1 for k in range(1, 41)} | {100: 100, 101: 100, 102: 100}


def test_near_duplicates_equal_all_pairs(spark, prose):
    rows = prose + ODD
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=2).collect()
    sets = {}
    for k, text in rows:
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), group[k]) for k, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_one_large_family_in_pieces(spark, prose, monkeypatch):
    monkeypatch.setattr(near_dedup, "KEY_BLOCK", 8)
    monkeypatch.setattr(near_dedup, "FAMILY_BLOCK", 200)
    text = prose[0][1] + " " + prose[1][1]
    rows = [(k, f"{text} end{k}") for k in range(40)]
    assert {r.component_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()} == {0}


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    levels, place = line_dedup.build_hash(keys)
    assert sorted(place) == list(range(5000))
    assert (line_dedup.look_up(levels, keys) == place).all()


@pytest.mark.parametrize("room", [256 << 20, 1])
def test_frequent_lines_go_in_one_pass_or_more(spark, monkeypatch, room):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 2)
    common = ["Same Line", "another", "third", "fourth"]
    rows = [(k, "\n".join([f"own {k}", *common[:1 + k % 4], "", f" {common[0].upper()}\t"])) for k in range(24)] + ODD
    found = {(r.doc_id, r.n_lines, r.n_dropped, r.text, r.kept_sha256) for r in line_dedup.drop_frequent_lines(
        spark.createDataFrame(rows, DOCS), min_documents=10, max_index_bytes=room).collect()}
    key = lambda line: line.strip(" \t\n\r\v\f").lower()
    counts = Counter(x for _, t in rows for x in {key(x) for x in (t or "").split("\n")} if x)
    want = set()
    for k, text in rows:
        lines = (text or "").split("\n")
        kept = "\n".join(x for x in lines if counts[key(x)] < 10)
        want.add((k, len(lines), sum(counts[key(x)] >= 10 for x in lines), kept, hashlib.sha256(kept.encode()).hexdigest()))
    assert found == want


def test_benchmark_passages_are_found_with_edits(spark, prose):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil their quiet kettles near the old harbour wall"
    edited = item.replace("jumps", "jumped").replace("quiet", "quite")
    rows = prose + ODD + [(500, f"{prose[0][1]} {item.upper()} {prose[1][1]}"), (501, f"{prose[2][1]}\n{edited} {prose[3][1]}"), (502, item[:50])]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, " "), (4, "w1 nowhere w2")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.edits) for r in decontamination.benchmark_matches(spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert found == {500: (1, 0), 501: (1, 4)}


def edited(text, edits, rng):
    """The text with letters changed, left out and added."""
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at:at + rng.randrange(2)] = rng.choice(["", "x", "q"])
    return "".join(text)


def fewest_edits(item, text):
    """Edits between the item and the part of the text that is nearest to it, by the plain table of all prefixes."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        before, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (letter != other)))
    return min(row)


def test_parts_of_benchmark_items_are_found(spark, prose):
    """Halves, and whole items with a tenth of their bytes edited, are found in made-up documents; others stay clean."""
    rng = random.Random(9)
    vowels = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4))) for _ in range(300)]
    items = [" ".join(rng.choice(vowels) for _ in range(n)) for n in (45, 60, 90, 800)]
    rows, want = list(prose), {}
    for k, item in enumerate(items):
        at = rng.randrange(len(item) // 2)
        for passage in (item[at:at + len(item) // 2 + 1], edited(item, len(item) // 10, rng), "".join(x for i, x in enumerate(item) if i % 12)):
            want[len(rows)] = (k, item, passage)
            rows.append((len(rows), f"{prose[k][1]} {passage} {prose[k + 4][1]}"))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_matches(spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert {k: r.item_id for k, r in found.items()} == {k: x[0] for k, x in want.items()}
    for doc, (_, item, passage) in want.items():
        if len(passage) < len(item) * 0.6:
            assert 0.4 < found[doc].share < 0.8
        elif len(item) < 1000:
            assert (found[doc].share, found[doc].edits) == (1, fewest_edits(item, passage))


def test_ruler_lines_do_not_multiply_matches():
    index = decontamination.index_items([(1, b"-" * 600), (2, b"=-" * 300 + b" the end of the table"), (3, b"0 1 " * 50)], 0.1)
    text = decontamination.normalised(b"-" * 1_000_000 + b" " + b"=-" * 200_000 + b" the end of the table " + b"0 1 " * 100_000)
    assert len(text) < 200
    assert {x[0] for x in decontamination.find_items(text, index)} == {0, 1, 2}


def test_more_edits_than_the_filter_can_take_are_refused():
    with pytest.raises(ValueError):
        decontamination.index_items([(1, b"some text")], 0.2)


def test_alignment_counts_edits():
    assert decontamination.align(b"abcdefgh", b"xxabcdefghyy", 2) == (0, 10)
    assert decontamination.align(b"abcdefgh", b"xxabcXefghyy", 2) == (1, 10)
    assert decontamination.align(b"abcdefgh", b"xxabcefghyy", 2) == (1, 9)
    assert decontamination.align(b"abcdefgh", b"xxabcdZefghyy", 2) == (1, 11)
    assert decontamination.align(b"abcdefgh", b"xxaZZZefghyy", 2) is None


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(5)
    plain, bad = [f"word{k}" for k in range(50)], ["awful", "vile", "nasty"]
    rows = [(k, " ".join(rng.choices(plain, k=30) + (rng.choices(bad, k=3) if k % 4 == 0 else []))) for k in range(800)]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(601, None), (None, 1)], "doc_id long, toxic int")
    found = [(r.doc_id, r.predicted) for r in toxicity_scores(docs, train(docs, labels)).collect()]
    assert len(found) == len(rows) + len(ODD)
    assert sum(p == (k % 4 == 0) for k, p in found if 600 <= k < 800) >= 195
    assert all(r.score == 0.5 for r in toxicity_scores(docs, train(docs, labels.limit(0))).collect())


def test_language_scores_have_exact_counts(spark, prose):
    docs = spark.createDataFrame(prose + ODD, DOCS)
    training = docs.where("doc_id % 3 <> 0")
    tokens = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(x for k, text in prose + ODD if k % 3 for x in tokens(text))
    total = sum(counts.values())
    found = language_scores(docs, training).collect()
    assert len(found) == len(prose) + len(ODD)
    texts = dict(prose + ODD)
    for r in found:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(x in counts for x in own), total)
        assert r.base_score == pytest.approx(sum(log10((counts[x] + 1) / (total + len(counts) + 1)) for x in own))
        assert r.score < 0


def test_every_repeated_word_is_learned(spark):
    """Texts that keep to one of 40 subjects, each with 50 words of its own; all 2,000 words are equally frequent."""
    rng = random.Random(8)
    rows = []
    for subject in range(40):
        for _ in range(20):
            own = [f"s{subject:02}w{k:02}" for k in range(50)]
            rng.shuffle(own)
            rows.append(" ".join(own))
    rng.shuffle(rows)
    pure = [" ".join(f"s{s}w{rng.randrange(50):02}" for _ in range(20)) for s in range(20, 40)]
    mixed = [" ".join(f"s{rng.randrange(20, 40)}{w[3:]}" for w in text.split()) for text in pure]
    docs = spark.createDataFrame(list(enumerate(pure + mixed)), DOCS)
    found = {r.doc_id: r.score for r in language_scores(docs, spark.createDataFrame(list(enumerate(rows)), DOCS).coalesce(1)).collect()}
    assert all(found[k] > found[k + 20] + 1 for k in range(20))


def test_language_model_chances_sum_to_one(spark):
    counts = spark.createDataFrame([(f"w{k}".encode(), 1 + k % 40) for k in range(900)] + [(b"", 30)], "token binary, n long")
    vocab = lm_scoring.vocabulary(counts)
    trainer = lm_scoring.Trainer(vocab)
    leaves = np.random.default_rng(4).integers(0, len(vocab.odds), 20_000)
    trainer.learn(leaves, *lm_scoring.contexts(leaves))
    every = np.arange(len(vocab.odds))
    texts = np.stack([np.full_like(every, 7), np.full_like(every, 300), every], axis=1).ravel()
    assert np.exp(lm_scoring.log_chances(trainer.model, vocab, texts)[2::3]).sum() == pytest.approx(1, abs=1e-4)


def test_words_end_at_ascii_white_space_only():
    odd = [None, "", " ", " a\x1c\x85\xa0b \n", *(f"{chr(k)}a{chr(k)}{chr(k)}b{chr(k)}" for k in range(300))]
    for kind in pa.string(), pa.large_string():
        found = split_texts(pa.array(odd, kind)).to_pylist()
        assert [[w.encode() for w in own] for own in found] == [(text or "").encode().split() + [b""] for text in odd]


def test_a_step_learns_from_every_decision_on_the_way_to_a_word(spark):
    """The tree is deeper than its blocks, so nodes of all kinds are met; each moves by the slopes of all words below it."""
    counts = spark.createDataFrame([(f"w{k}".encode(), 5 + k % 40) for k in range(3000)] + [(b"", 30)], "token binary, n long")
    vocab = lm_scoring.vocabulary(counts)
    trainer, old = lm_scoring.Trainer(vocab), lm_scoring.start(vocab)
    leaves = np.random.default_rng(4).integers(0, len(vocab.odds), 4000)
    near, far = lm_scoring.contexts(leaves)
    guess, slope, times = lm_scoring.guesses(old, near, far), np.zeros_like(old["node"]), np.zeros(len(vocab.odds))
    for leaf, own in zip(leaves.tolist(), guess):
        node = vocab.root
        while node:
            right = leaf >= node
            slope[node] += lm_scoring.contrast(own @ old["node"][node], lm_scoring.NOISE * lm_scoring.chance(vocab.odds[node]), right) * own
            times[node] += 1
            node = int(vocab.children[int(right), node])
    want = old["node"] + lm_scoring.RATE * slope / np.sqrt(1e-2 + (slope ** 2).mean(axis=1, keepdims=True))
    trainer.learn(leaves, near, far)
    assert trainer.model["node"] == pytest.approx(want, abs=1e-4)
    assert (trainer.times()["node"] == times).all() and trainer.times()["context"].sum() == 2 * len(leaves)


def test_noise_counts_as_expected_over_all_draws():
    """The slope equals the mean over every possible outcome of the decisions made by counts alone."""
    odds, share, right = np.array([-2.0, 0.3, 1.5]), np.array([0.1, 0.5, 0.8]), np.array([True, False, True])
    p, n = lm_scoring.chance(odds), lm_scoring.NOISE
    real = p / (p + n * share), (1 - p) / (1 - p + n * (1 - share))  # to the right, to the left
    want = np.where(right, (1 - real[0]) * (1 - p), (real[1] - 1) * p)
    for drawn in range(n + 1):
        chance = comb(n, drawn) * share ** drawn * (1 - share) ** (n - drawn)
        want += chance * ((n - drawn) * real[1] * p - drawn * real[0] * (1 - p))
    assert lm_scoring.contrast(odds, n * share, right) == pytest.approx(want)


def test_mixing_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(k, " ".join(rng.choices(["red", "green", "blue"] if k % 5 else ["one", "two", "six"], k=20 + k % 7))) for k in range(300)]
    docs = spark.createDataFrame([(k, t, 7) for k, t in rows + ODD], DOCS + ", rate int")
    labelled = spark.createDataFrame([(k, "colour" if k % 5 else "number") for k in range(100)] + [(101, None)], "doc_id long, domain string")
    found = mixing_rates(docs, labelled, {"colour": 1, "number": 1}).collect()
    sums = {d: sum(r.rate * r.n_tokens * r.memberships[d] for r in found) for d in ("colour", "number")}
    total = sum(r.n_tokens for r in found)
    assert len(found) == len(rows) + len(ODD) and min(r.rate for r in found) >= 0
    assert sums["colour"] == pytest.approx(total / 2, rel=0.01) and sums["number"] == pytest.approx(total / 2, rel=0.01)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert near_dedup.near_duplicates(none).isEmpty() and line_dedup.drop_frequent_lines(none).isEmpty()
    assert toxicity_scores(none, train(none, labels)).isEmpty() and language_scores(none, none).isEmpty()
    assert decontamination.benchmark_matches(none, spark.createDataFrame([], "item_id long, text string")).isEmpty()
    assert mixing_rates(none, spark.createDataFrame([(1, "a")], "doc_id long, domain string"), {"a": 1}).isEmpty()


def test_mixing_tells_what_it_misses(spark):
    docs = spark.createDataFrame([(k, "red green" if k < 5 else "one two") for k in range(10)], DOCS)
    labelled = spark.createDataFrame([(1, "colour"), (2, "colour"), (7, "number")], "doc_id long, domain string")
    with pytest.warns(UserWarning, match="no labelled documents for music"):
        mixing_rates(docs, labelled, {"colour": 1, "music": 1})
    with pytest.warns(UserWarning, match="off their targets: colour by -"):
        mixing_rates(docs, labelled, {"colour": 9, "number": 1}, max_steps=1)


def test_mixing_without_labels_uses_every_document_once(spark):
    docs = spark.createDataFrame([(1, "red green"), (2, None)], DOCS)
    with pytest.warns(UserWarning, match="no labelled documents for colour"):
        found = mixing_rates(docs, spark.createDataFrame([], "doc_id long, domain string"), {"colour": 1}).collect()
    assert {tuple(r) for r in [(r.doc_id, r.n_tokens, r.rate, len(r.memberships)) for r in found]} == {(1, 2, 1.0, 0), (2, 0, 1.0, 0)}
