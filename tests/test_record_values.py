"""Records, views and feed messages against an independent protobuf reader and plain Python, over whole tables."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

from tickframe.plans import jobs

KINDS = {"xch.bars.minute.v2": "candle", "xch.stats.day.v2": "rolling"}


def _messages():
    """Message classes for trades, candles and statistics, from their field numbers."""
    file, types = descriptor_pb2.FileDescriptorProto(name="market.proto", package="m", syntax="proto3"), descriptor_pb2.FieldDescriptorProto
    fields = {
        "Amount": [("unscaled", 1, "int64"), ("scale", 2, "int32")],
        "Trade": [("timestamp", 1, "int64"), ("order_id", 2, "int64"), ("instrument_id", 4, "int32"), ("quantity", 5, "Amount"), ("side", 6, "int32"), ("price", 7, "Amount")],
        "Candle": [("instrument_id", 1, "int32"), ("volume", 2, "Amount"), *((n, k, "Amount") for k, n in enumerate(("open", "high", "low", "close"), 4)),
                   ("count", 8, "int32"), ("start_time", 9, "int64"), ("end_time", 10, "int64")],
        "Rolling": [("instrument_id", 1, "int32"), ("tickers", 2, "Trade*"), *((n, k, "Amount") for k, n in enumerate(("volume", "price_change", "open", "high", "low", "close"), 3)),
                    ("count", 9, "int32"), ("start_time", 10, "int64"), ("end_time", 11, "int64")],
    }
    for name, members in fields.items():
        message = file.message_type.add(name=name)
        for member, number, kind in members:
            label = types.LABEL_REPEATED if kind.endswith("*") else types.LABEL_OPTIONAL
            if kind in ("int32", "int64"):
                message.field.add(name=member, number=number, label=label, type=types.TYPE_INT32 if kind == "int32" else types.TYPE_INT64)
            else:
                message.field.add(name=member, number=number, label=label, type=types.TYPE_MESSAGE, type_name=f".m.{kind.rstrip('*')}")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file)
    return {name: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"m.{name}")) for name in fields}


MESSAGES = _messages()


def _read(kind: str, value: bytes):
    message = MESSAGES[kind]()
    message.ParseFromString(bytes(value))
    return message


def _amount(member) -> Decimal:
    return Decimal(member.unscaled).scaleb(-member.scale)


def _text(member) -> str:
    return f"{_amount(member):f}" if member.scale > 0 else str(member.unscaled * 10 ** -member.scale)


@pytest.fixture(scope="module")
def updates(sf0001):
    """Each changelog record once, by topic, partition and offset."""
    return {(r["topic"], r["partition"], r["offset"]): r for r in pq.read_table(os.path.join(sf0001, "market_updates.parquet")).to_pylist()}


def _key(record) -> tuple[int, int | None]:
    """Instrument and window start of a record key."""
    key = bytes(record["key"])
    return (int(key[:-8]), int.from_bytes(key[-8:], "big", signed=True)) if KINDS[record["topic"]] == "candle" else (int(key), None)


def test_views_and_feed_show_what_the_records_hold(spark, sf0001, updates):
    good = {(r.topic, r.partition, r.offset) for r in jobs.market_update_decode(spark, sf0001).where("error is null").collect()}
    views = {(r.topic, r.partition, r.offset): r for view in (jobs.candle_view, jobs.rolling_view) for r in view(spark, sf0001).collect()}
    feed = {(r.topic, r.partition, r.offset): r for r in jobs.market_feed(spark, sf0001).collect()}
    assert 0.99 * len(updates) < len(good) and set(views) == set(feed) == good
    for at in good:
        kind, view = KINDS[at[0]], views[at]
        message, instrument = _read(kind.capitalize(), updates[at]["value"]), _key(updates[at])[0]
        texts = {n: _text(getattr(message, n)) for n in ("volume", *(["price_change"] if kind == "rolling" else []), "open", "high", "low", "close")}
        assert {n: view[n] for n in texts} == texts
        assert (view.instrument_id, view["count"], view.start_time, view.end_time) == (instrument, message.count, message.start_time, message.end_time)
        members = {"instrumentId": instrument, **{n.replace("_c", "C"): t for n, t in texts.items()}, "count": message.count,
                   "startTime": str(message.start_time), "endTime": str(message.end_time)}
        members = {n: x for n, x in members.items() if x not in (0, "0") or n not in ("instrumentId", "count", "startTime", "endTime")}
        assert feed[at].json == json.dumps(members, separators=(",", ":"))
        assert (feed[at].kind, feed[at].instrument_id, feed[at].ts_ms) == (kind, instrument, message.end_time)


def test_tail_starts_at_each_partitions_first_new_record(spark, sf0001, updates):
    starts = defaultdict(lambda: 2**63)
    for (topic, partition, offset), r in updates.items():
        if r["timestamp"].timestamp() * 1000 >= jobs.TAIL_START_MS:
            starts[topic, partition] = min(starts[topic, partition], offset)
    want = {at: (KINDS[at[0]], *_key(r), r["value"]) for at, r in updates.items() if at[2] >= starts[at[0], at[1]]}
    found = jobs.changelog_tail(spark, sf0001).collect()
    assert len(found) == len(want) > 0
    assert {(r.topic, r.partition, r.offset): (r.kind, r.instrument_id, r.window_start, r.value and bytes(r.value)) for r in found} == want


def test_log_scan_and_new_keys_follow_the_payload(spark, sf0001):
    log = {(r["partition"], r["offset"]): r for r in pq.read_table(os.path.join(sf0001, "trade_log.parquet")).to_pylist()}
    scanned = jobs.trade_log_scan(spark, sf0001).collect()
    assert 0.99 * len(log) < len(scanned) == len({(r.partition, r.seq) for r in scanned})
    for r in scanned:
        message = _read("Trade", log[r.partition, r.seq]["value"])
        assert (r.ts_ms, r.order_id, r.instrument_id, r.side) == (message.timestamp, message.order_id, message.instrument_id, ["BUY", "SELL"][message.side])
        assert (r.price, r.quantity) == (_amount(message.price), _amount(message.quantity))
    for r in jobs.rekey_by_instrument(spark, sf0001).collect():
        record = log[r.partition, r.offset]
        assert bytes(r.value) == record["value"] and bytes(r.key) == str(_read("Trade", r.value).instrument_id).encode()


@pytest.mark.parametrize("kind, published, source, time", [
    ("candle", jobs.candle_changelog_sink, jobs.candle_revisions, "window_start"), ("rolling", jobs.rolling_changelog_sink, jobs.rolling_stats, None)])
def test_published_records_hold_the_aggregates(spark, sf0001, kind, published, source, time):
    late = {r.seq for r in jobs.late_trades(spark, sf0001).where("late").collect()} if kind == "candle" else set()
    found, rows = published(spark, sf0001).collect(), {r.seq: r for r in source(spark, sf0001).collect()}
    assert {r.seq for r in found} == set(rows) - late
    times = {r["seq"]: r["ts_ms"] for r in pq.read_table(os.path.join(sf0001, "trades.parquet"), columns=["seq", "ts_ms"]).to_pylist()}
    windows = {(rows[s].instrument_id, rows[s][time]) for s in late} if time else set()
    for r in found:
        row, message = rows[r.seq], _read(kind.capitalize(), r.value)
        key = str(row.instrument_id).encode() + (row[time].to_bytes(8, "big") if time else b"")
        assert (bytes(r.key), r.partition, round(r.timestamp.timestamp() * 1000)) == (key, row.instrument_id % 12, times[r.seq])
        if not time or (row.instrument_id, row[time]) not in windows:  # late trades are in the revisions, not in the records
            names = ["open", "high", "low", "close", "volume"] + ["price_change"] * (kind == "rolling")
            assert {n: _amount(getattr(message, n)) for n in names} == {n: row[n] for n in names}
            assert (message.instrument_id, message.count, message.start_time, message.end_time) == (row.instrument_id, row.trade_count, row.start_time, row.end_time)
