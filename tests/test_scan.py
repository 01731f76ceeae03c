"""Running aggregates: equal to a plain window for any spacing of the ordering column, with few chunks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickframe.operators import scan
from tickframe.sources.tables import read_table

from conftest import normalize


@pytest.mark.parametrize("step", [1000, 4_000_000_007])
def test_running_aggregate_equals_window(spark, monkeypatch, step):
    monkeypatch.setattr(scan, "CHUNK_ROWS", 50)
    rng = random.Random(step)
    rows = [(5 * 10**18 + k * step, rng.choice([1, 1, 1, 2, 3]), rng.randrange(1000)) for k in range(600)] + [(7 * 10**18 + 1000 * k, 1, k) for k in range(300)]
    df = spark.createDataFrame(rows + rows[:40], "seq long, key int, x int")
    found = scan.running_aggregate(df, "key", "seq", [("top", "max", "x"), ("low", "min", "x"), ("total", "sum", "x"), ("n", "count", "x")], inclusive=False, dedup=True)
    before = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.distinct().select("*", F.max("x").over(before), F.min("x").over(before), F.sum("x").over(before), F.count("x").over(before))
    assert normalize(found.collect()) == normalize(want.collect())
    sizes = [r[1] for r in scan.in_chunks(df, "seq").groupBy("_chunk").count().collect()]
    assert len(sizes) > 15 and max(sizes) < 120


def test_chunk_totals_stay_few(spark, sf001, monkeypatch):
    """Ids of real logs lie far apart; the totals that cross chunks must not grow with the gaps."""
    trades = read_table(spark, sf001, "trades")
    monkeypatch.setattr(scan, "CHUNK_ROWS", trades.count() // 8)
    chunked = scan.in_chunks(trades, "seq")
    chunks, totals = chunked.agg(F.countDistinct("_chunk"), F.countDistinct("_chunk", "instrument_id")).first()
    assert 6 <= chunks <= 9 and totals <= chunks * 400
    hot = chunked.where("instrument_id = 0").groupBy("_chunk").count()
    assert hot.count() == chunks


def test_running_aggregate_of_nothing(spark):
    df = spark.createDataFrame([], "seq long, key int, x int")
    assert scan.running_aggregate(df, "key", "seq", [("n", "count", "x")]).count() == 0
