"""Page, archive, vector and conversation operators on small rows."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest

from tickframe.llm import warc
from tickframe.llm.neighbours import hilbert_keys, nearest
from tickframe.llm.quote_threads import unquoted_threads
from tickframe.llm.url_filters import judge_urls

PAGES = "page_id long, url string, html string"


def test_block_decisions_reach_aliases(spark):
    rules = spark.createDataFrame([("bad.example", "/", "block"), ("bad.example", "/fine/", "allow"), ("ok.example", "/", "allow")],
                                  "host string, path string, action string")
    link = '<LINK href="{}" rel="canonical">'.format
    pages = spark.createDataFrame([
        (1, "http://Sub.BAD.example/x?y", None), (2, "http://bad.example/fine/1", ""), (3, "https://copy.example/a", link("http://bad.example/x")),
        (4, "http://www.copy.example/a.html#top", None), (5, "http://mixed.example/", link("http://hub.example/")),
        (6, "http://ok.example/p", link("http://hub.example/")), (7, "http://bad.example/q", '<meta http-equiv=refresh content="0; url=http://hub.example/">'),
        (8, None, None), (9, "no address", "<link rel=canonical>"), (10, "http://bad.example", None), (11, "http://far.example/1", None), (12, "http://bad.example/x", None)], PAGES)
    redirects = spark.createDataFrame([("http://far.example/1", "http://step.example/"), ("http://step.example/", "http://copy.example/a"), (None, "x")], "source string, target string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict, r.via) for r in judge_urls(pages, rules, redirects).collect()}
    assert found == {
        1: ("sub.bad.example", "/x", "bad.example/", "block", "rule"), 2: ("bad.example", "/fine/1", "bad.example/fine/", "allow", "rule"),
        3: ("copy.example", "/a", None, "block", "alias"), 4: ("www.copy.example", "/a.html", None, "block", "alias"),
        5: ("mixed.example", "/", None, "allow", "default"), 6: ("ok.example", "/p", "ok.example/", "allow", "rule"),
        7: ("bad.example", "/q", "bad.example/", "block", "rule"), 8: ("", "", None, "allow", "default"), 9: ("", "", None, "allow", "default"),
        10: ("bad.example", "", None, "allow", "default"), 11: ("far.example", "/1", None, "block", "alias"), 12: ("bad.example", "/x", "bad.example/", "block", "rule")}


def test_block_decisions_reach_relative_links(spark):
    rules = spark.createDataFrame([("bad.example", "/en/", "block")], "host string, path string, action string")
    link = '<link rel="canonical" href="{}">'.format
    targets = ["/de/1", "../de/./2?x=http://other.example/", "//copy.example/3", "4"]
    pages = [(k, f"http://bad.example/en/{k}x?q=/a/b", link(t)) for k, t in enumerate(targets)]
    pages += [(10, "http://bad.example/de/1", None), (11, "http://bad.example/de/2", None), (12, "https://copy.example/3", None), (13, "http://bad.example/de/4", None),
              (14, "http://new.example/old", '<meta http-equiv="refresh" content="0; url=/new">'), (15, "http://new.example/new", link("http://bad.example/en/9")), (16, None, link("/de/1"))]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(pages, PAGES), rules).collect()}
    assert found == dict.fromkeys([0, 1, 2, 3, 10, 11, 12], "block") | {13: "allow", 14: "allow", 15: "allow", 16: "allow"}
    ruled = spark.createDataFrame([("bad.example", "/en/", "block"), ("new.example", "/new", "block")], "host string, path string, action string")
    assert {r.page_id: r.via for r in judge_urls(spark.createDataFrame(pages, PAGES), ruled).collect()}[14] == "alias"


def test_pages_survive_archiving(spark, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 300)
    tricky = "WARC/1.1\r\n\r\n" * 60 + "é\x00"
    rows = [(1, "http://a/", tricky), (2, None, None), (3, "http://b/ c\r\nd", tricky), (4, "u", "x" * 99), (5, "u", "x" * 99), (0, "u", "0\r\n\r\n")]
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.problem) for r in warc.page_records(spark.createDataFrame(rows, PAGES)).collect()}
    want = {}
    for k, _, html in rows:
        data = (html or "").encode()
        want[k] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if k == 3 else "response", 1 if k == 3 else None, None)
    assert found == want
    assert warc.page_records(spark.createDataFrame([], PAGES)).isEmpty()


def test_segments_are_verified(spark, tmp_path):
    """Archives made up by hand: a record in three parts across two files, one without its end, and one with a wrong length."""
    def part(name, number, block, total=None):
        own = [("WARC-Type", "response"), ("WARC-Record-ID", name)] if number == 1 else [("WARC-Type", "continuation"), ("WARC-Record-ID", f"{name}{number}"), ("WARC-Segment-Origin-ID", name)]
        return warc.record([*own, ("WARC-Segment-Number", number), *([("WARC-Segment-Total-Length", total)] if total else [])], block) + b"\r\n\r\n"

    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(part("whole", 3, b"ef", 6)) + gzip.compress(part("whole", 1, b"ab")) + gzip.compress(part("open", 1, b"ab")))
    (tmp_path / "b.warc").write_bytes(part("whole", 2, b"cd") + part("short", 1, b"ab") + part("short", 2, b"cd", 9) + b"junk")
    found = {r.record_id: (r.payload and bytes(r.payload), r.problem) for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert found == {"whole": (b"abcdef", None), "open": (None, "incomplete segments"), "short": (None, "incomplete segments")}
    assert warc.unchunked(warc.chunked(b"abc" * 40_000)) == b"abc" * 40_000
    assert warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n") is None


def test_hilbert_neighbours_touch():
    grid = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    ordered = grid[np.argsort(hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[1000:1400] = vectors[50]  # one vector in many rows
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0])]
    found = {}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0").collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    right = 0
    for q in range(0, 3000, 50):
        similar = np.round(unit @ unit[q], 12)
        similar[q] = -2
        want = np.lexsort((np.arange(3000), -similar))[:5]
        assert sorted(found[q]) == [1, 2, 3, 4, 5]
        assert [found[q][k][1] for k in range(1, 6)] == pytest.approx([similar[found[q][k][0]] for k in range(1, 6)])
        right += len({v for v, _ in found[q].values()} & set(want.tolist()))
    assert set(found) == set(range(0, 3000, 50)) and right >= 0.9 * 5 * 60
    assert found[1000].keys() == found[50].keys() and found[50][1][0] == 1000


def test_quotations_become_threads(spark):
    """A made-up exchange in which two answers quote what they reply to."""
    rows = [(1, 0, "user", "How do I sort?\nAnd where?"), (1, 1, "user", "Other question"), (1, 2, "assistant", "> how do I  sort?\nUse a list."),
            (1, 3, "user", "> > How do I sort?\n> Use a list.\nThanks!"), (1, 4, "assistant", ">other question\n\nYes."), (1, 5, None, "> never said\n"), (2, 0, "user", None)]
    found = {(r.conv_id, m.turn): (r.thread, m.reply_to, m.quoted_lines, m.linked_lines, m.text) for r in unquoted_threads(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect() for m in r.messages}
    assert found == {(1, 0): (0, None, 0, 0, "How do I sort?\nAnd where?"), (1, 1): (1, None, 0, 0, "Other question"), (1, 2): (0, 0, 1, 1, "Use a list."),
                     (1, 3): (0, 2, 2, 2, "Thanks!"), (1, 4): (1, 1, 1, 1, "Yes."), (1, 5): (5, None, 1, 0, "> never said"), (2, 0): (0, None, 0, 0, "")}


def test_threads_keep_prompts_and_follow_quotations_wrapped_anew(spark):
    """A made-up exchange with two branches, a prompt, and a quotation that a mail client wrapped anew."""
    rows = [(1, 0, "a", "Which of these two ways is the better one?"), (1, 1, "b", "> Which of these two\n> ways is the better one?\n\nThe first:\n>>> import x"),
            (1, 2, "c", "> which of these two ways is the better one?\nThe second."), (1, 3, "a", "> The first:\n> >>> import x\nIt works."),
            (None, 1, "d", "x"), (None, 1, "d", "x")]
    found = unquoted_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted([(m.turn, m.reply_to, m.text) for m in r.messages] for r in found if r.conv_id is None) == [[(1, None, "x")]] * 2
    thread, = [r for r in found if r.conv_id == 1]
    assert [(m.turn, m.reply_to, m.text) for m in thread.messages] == [
        (0, None, "Which of these two ways is the better one?"), (1, 0, "The first:\n>>> import x"), (3, 1, "It works."), (2, 0, "The second.")]
    assert thread.formatted.startswith("a\nWhich of these two ways is the better one?\n\nb\nThe first:")
