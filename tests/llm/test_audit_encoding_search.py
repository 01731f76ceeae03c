"""Filter audit, byte-pair encoding and lexical search on small rows, against plain Python and the tokenizer library."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import permutations
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickframe.llm import filter_audit, lexical_search
from tickframe.llm.bpe import Encoder, decode_ids, encode_texts, encoded_digests, token_names
from tickframe.llm.filter_audit import audit_filters
from tickframe.llm.lexical_search import ranked_documents

WORDS = [f"w{k}" for k in range(300)]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def made_up_documents():
    """Texts that pass and fail each filter in many mixtures, with copies, and odd rows."""
    rng = random.Random(5)
    rows = []
    for k in range(120):
        words = [rng.choice(WORDS[:rng.choice([40, 300])]) for _ in range(rng.choice([50, 199, 200, 250]))]
        text = " ".join(w.upper() if rng.random() < k % 3 / 20 else w for w in words) + rng.choice(["", "", " #", "|"])
        rows.append((k, text, rng.choice(["en", "de", None])))
    rows += [(200 + k, rows[k % 7][1], "en") for k in range(40)]
    return rows + [(900, None, "en"), (901, "", "de"), (902, "", "en"), (903, " \n", ""), (904, "one", "en"), (904, "one", "en"), (None, "one", "en"), (905, "é" * 50 + "AB", "en")]


def audited(rows, labels):
    """``{(part, order, step): counts}`` by going through every order for itself."""
    first, found = {}, []
    for k, text, _ in rows:
        if k is not None:
            first[text or ""] = min(k, first.get(text or "", k))
    for k, text, lang in rows:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": k is not None and first[text] < k}
        found.append((lang or "", {f for f, failed in fails.items() if failed}, *labels.get(k, (0, 0))))
    out, shapley = {}, Counter()
    for part in {x[0] for x in found}:
        everyone = [x for x in found if x[0] == part]
        for order in permutations("ABCDE"):
            left = everyone
            for step, name in enumerate(order, 1):
                removed, left = [x for x in left if name in x[1]], [x for x in left if name not in x[1]]
                shapley[part, name] += len(removed)
                out[part, "".join(order), step] = (len(left), len(removed), sum(name in x[1] for x in everyone) - len(removed),
                                                   sum(x[1] == {name} for x in everyone), sum(x[2] == 1 for x in removed), sum(x[3] == 1 for x in removed))
    return {k: v + (shapley[k[0], k[1][k[2] - 1]],) for k, v in out.items()}


@pytest.mark.parametrize("frequent", [1000, 10])
def test_filter_audit_equals_going_through_every_order(spark, monkeypatch, frequent):
    monkeypatch.setattr(filter_audit, "FREQUENT", frequent)
    rows = made_up_documents()
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 300, 3)} | {904: (1, None)}
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, part string")
    found = audit_filters(documents, spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(0, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == audited(rows, labels)


def test_filter_audit_of_no_documents_is_empty(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


# Made-up scraps: marks that combine, letters that change length in lower case, rare white space, tokens spelled out.
SCRAPS = ["a", "b", "th", "é", "ß", "'s", "'LL", " ", "  ", "\t", "<|endoftext|>", "<|startoftext|>", "<|END", "́", "日本", "1", "23", "!", "...", "</w>",
          "\x85", "\xa0", "\x1c", "\x00", "Σ", "İ", "ﬁ", "e", "aa", "in", "​", "👍", "\U0001F469‍"]


def test_encoding_equals_the_tokenizer_library(definition):
    encoder, library, rng = Encoder(definition), Tokenizer.from_str(definition), random.Random(7)
    texts = ["".join(rng.choice(SCRAPS) for _ in range(rng.randrange(14))) for _ in range(5000)]
    texts += ["".join(rng.choice("aabcdeinorst ") for _ in range(rng.randrange(40))) for _ in range(5000)]
    texts += ["a" * 30_001, "ab" * 20_000, "the cat " * 5000]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids, text[:80]
    column = pa.array([None, *texts, "", None])
    whole = Encoder(definition).encode_column(column)
    assert whole.to_pylist() == [None, *map(encoder.encode, texts), [], None]
    assert encoder.encode_column(column[5000:5100]).equals(whole[5000:5100]) and len(encoder.encode_column(column[:0])) == 0
    names = token_names(definition)
    assert names == {i: library.id_to_token(i) for i in range(library.get_vocab_size())}


def test_encoding_keeps_rows_and_columns(spark, definition):
    rows = [(1, None, "x"), (2, "", None), (3, "Hello  world's <|endoftext|>", "y"), (3, "Hello  world's <|endoftext|>", "y"), (None, " \n", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = decode_ids(encode_texts(documents, definition), definition)
    assert coded.columns == ["doc_id", "text", "ids", "decoded"]
    found = {r.doc_id: (r.ids, r.decoded) for r in coded.collect()}
    assert found == {1: (None, None), 2: ([], ""), 3: ([3306, 1002, 568, 49407], "hello</w> world</w> 's</w> <|endoftext|>"), None: ([], "")}
    empty = hashlib.sha256(b"").hexdigest()
    digests = encoded_digests(documents, definition).collect()
    assert len(digests) == 5 and {tuple(r) for r in digests if r.doc_id in (1, 2)} == {(1, 0, empty, empty), (2, 0, empty, empty)}
    assert {r.ids_sha256 for r in digests if r.doc_id == 3} == {hashlib.sha256(b"3306 1002 568 49407").hexdigest()}
    assert encoded_digests(documents.limit(0), definition).count() == 0


def test_encoding_looks_up_each_chunk_of_a_column_once(definition, monkeypatch):
    encoder, asked = Encoder(definition), []
    own = encoder.chunk_ids
    monkeypatch.setattr(encoder, "chunk_ids", lambda chunks: asked.extend(chunks) or own(chunks))
    assert encoder.encode_column(pa.array(["the cat the cat", "cat the"] * 50)).flatten().to_pylist() == encoder.encode("the cat the cat cat the") * 50
    assert sorted(asked[:3]) == [b"", b"cat", b"the"] and len(asked) == 3 + 6


def test_encoding_refuses_other_models(definition):
    with pytest.raises(ValueError, match="byte_fallback"):
        Encoder(definition.replace('"byte_fallback": false', '"byte_fallback": true').replace('"byte_fallback":false', '"byte_fallback":true'))


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(rows, items, k):
    """The result by scoring every document for every item in plain integers."""
    terms = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(i, Counter(terms(t))) for i, t in rows]
    filled, total, having = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted), Counter(t for _, c in counted for t in c)
    own = {}
    for i, text in items:
        own.setdefault(i, set()).update(terms(text))
    out = []
    for i, found in own.items():
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * filled // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in found if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(i, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores, key=lambda x: x[:3])[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("sizes", [(256, 4096, 256, 1 << 20), (4, 7, 3, 40)])
def test_search_equals_scoring_every_pair(spark, monkeypatch, sizes):
    for name, size in zip(("ITEMS", "TERMS", "DOCUMENTS", "PASS_TERMS"), sizes):
        monkeypatch.setattr(lexical_search, name, size)
    rng = random.Random(9)
    text = lambda: rng.choice([" ", "-", "\n"]).join(rng.choice(["Über", "ZWEI", "x9", "naïve", *WORDS[:60]]) for _ in range(rng.randrange(1, 40)))
    rows = [(k, text()) for k in range(90)]
    rows += [(100 + k, rows[k % 4][1]) for k in range(30)] + [(900, None), (901, ""), (902, "... !"), (904, "w1"), (904, "w1"), (None, "w1 w2")]
    items = [(k, text()) for k in range(12)] + [(3, "w5 w6"), (50, None), (51, "?"), (None, "w7")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(3)
    found = ranked_documents(documents, spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, rank int"), k=7)
    assert sorted(map(tuple, found.collect()), key=repr) == ranked(rows, items, 7)


def test_search_in_or_for_nothing_is_empty(spark):
    nothing, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "w1")], "doc_id long, text string")
    assert ranked_documents(nothing, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert ranked_documents(some, nothing.withColumnRenamed("doc_id", "item_id")).count() == 0
