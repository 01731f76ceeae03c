"""Messages decoded side by side come out as the strict reader decodes each alone."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from tickframe.functions import wire


def _varint(n: int) -> bytes:
    n &= 2**64 - 1
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes(out + bytes([n]))


def _message(rng: random.Random, fields: dict) -> bytes:
    """A message with its fields in any order, some absent and some repeated."""
    number = lambda: rng.choice([0, 1, -1, 300, rng.getrandbits(31), rng.getrandbits(64)])
    parts = []
    for key, (_, kind) in rng.choices(list(fields.items()), k=rng.randrange(12)):
        if kind in ("dec", "trades"):
            inner = _message(rng, wire.TRADE_FIELDS) if kind == "trades" else b"".join(
                _varint(m << 3) + _varint(number()) for m in rng.choices([1, 2], k=rng.randrange(4)))
            parts.append(_varint(key << 3 | 2) + _varint(len(inner)) + inner)
        else:
            parts.append(_varint(key << 3) + _varint(rng.randrange(2) if kind == "side" else number()))
    return b"".join(parts)


def _damaged(rng: random.Random, message: bytes) -> bytes:
    """Deliberately corrupted for the test: cut short, or with some bytes changed."""
    message = bytearray(message[:rng.randrange(len(message) + 1)] if rng.random() < 0.5 else message)
    for _ in range(rng.randrange(3) if message else 0):
        message[rng.randrange(len(message))] = rng.choice([0, 1, 8, 0x0A, 0x7F, 0x80, 0xFF, rng.randrange(256)])
    return bytes(message)


@pytest.mark.parametrize("kind", ["trade", "candle", "rolling"])
def test_batches_decode_like_single_messages(kind):
    rng = random.Random(kind)
    values = [None, b"", b"\x80" * 11 + b"\x00"]
    for _ in range(4000):
        message = _message(rng, wire.MESSAGE_FIELDS[kind])
        values.append(message if rng.random() < 0.6 else _damaged(rng, message))
    added = wire.raw_fields(kind)
    schema = T.StructType([T.StructField("value", T.BinaryType()), *added])
    names = [f.name for f in added]
    decode = wire._decoder(lambda batch: wire.np.full(batch.num_rows, kind, object), "value", schema, names)
    got = pa.Table.from_batches(decode([pa.record_batch([pa.array(values, pa.binary())], names=["value"])])).to_pylist()
    rows, errors = wire._decode_closely(values, wire.MESSAGE_FIELDS[kind])
    assert got == [{"value": v} | {n: r.get(n) for n in names[:-1]} | {"wire_error": e} for v, r, e in zip(values, rows, errors)]
    assert 200 < sum(e is not None for e in errors) < 2500
    _, kept = wire._decode_plain(pa.array(values[3:], pa.binary()), wire.MESSAGE_FIELDS[kind], {f.name: f.type for f in wire.to_arrow_schema(schema)})
    assert len(kept) >= 0.95 * sum(e is None for e in errors)
