"""Streams equal their batch forms, also when stopped and resumed from the checkpoint."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tickframe.operators import candles
from tickframe.plans.jobs import compact_changelogs
from tickframe.sources.logs import decode_market_updates_full, decode_trade_records, scan_trade_log
from tickframe.streaming import logs as stream_logs

from conftest import normalize


def _split(table_path: str, order: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files cut along ``order``; returns the folder and the file paths."""
    table = pq.read_table(table_path).sort_by(order)
    folder = tempfile.mkdtemp(prefix="tickframe-stream-in-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def _staged(paths: list[str]) -> tuple[str, list[str]]:
    """An empty input folder, and the files to move into it one by one."""
    return tempfile.mkdtemp(prefix="tickframe-stream-src-"), paths


def _feed(src: str, path: str) -> None:
    os.link(path, os.path.join(src, os.path.basename(path)))


def _out_of_order(table: pa.Table, folder: str, key: str) -> list[str]:
    """Three files: the middle of the table, then its oldest rows with copies of the first file's, then the rest."""
    table = table.sort_by(key)
    n = table.num_rows
    parts = [table.slice(n // 3, n // 3), pa.concat_tables([table.slice(0, n // 3), table.slice(n // 3, 50)]), table.slice(2 * (n // 3))]
    paths = [os.path.join(folder, f"part-{i}.parquet") for i in range(3)]
    for part, path in zip(parts, paths):
        pq.write_table(part, path)
    return paths


BIG = 7_400_000_000_000_000_000  # positions in real logs are this large and far apart


def _trades_file(folder: str, name: str, rows) -> None:
    """A file of trades from ``(seq, ts_ms, instrument, price)``; it appears in ``folder`` complete."""
    schema = pa.schema([("seq", pa.int64()), ("ts_ms", pa.int64()), ("order_id", pa.int64()), ("instrument_id", pa.int32()), ("side", pa.string()),
                        ("price", pa.decimal128(18, 2)), ("quantity", pa.decimal128(18, 0))])
    rows = [{"seq": BIG + seq * 3_000_000_001, "ts_ms": ts, "order_id": 0, "instrument_id": i, "side": "BUY", "price": Decimal(price), "quantity": Decimal(1)}
            for seq, ts, i, price in rows]
    path = os.path.join(tempfile.mkdtemp(prefix="tickframe-file-"), name)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    os.link(path, os.path.join(folder, name))


def test_stream_compaction_equals_batch_across_restart(spark, sf0001):
    _, files = _split(os.path.join(sf0001, "market_updates.parquet"), "offset", 3)
    src, _ = _staged(files)
    out = tempfile.mkdtemp(prefix="tickframe-compaction-")
    for f in files:
        _feed(src, f)
        live = stream_logs.stream_changelog_compaction(spark, src, out)
    batch = compact_changelogs(spark, spark.read.parquet(*files), tempfile.mkdtemp(prefix="tickframe-compacted-"))
    assert normalize(live.collect()) == normalize(batch.collect())
