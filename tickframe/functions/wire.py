"""The protobuf wire format of the log records.

Encoding gives canonical proto3 bytes: zero integers and BUY are left out, a
decimal is a nested message ``{unscaled_val = 1, scale = 2}`` that is always
present, negative integers take ten bytes.  Spark SQL turns the columns into
integers, and an Arrow function writes a batch of messages side by side in numpy.
Only the headers around a trade list are built as hex text in SQL, since a
list is text joined by an aggregate.

Decoding needs a loop over bytes, which built-in expressions cannot express,
so it runs in ``mapInArrow``: Spark partitions the records, and each task
decodes its Arrow batches.  A log message is nothing but varints, so a batch is
decoded side by side in numpy, one field of all its messages per step; whatever
is unusual, such as unknown fields or cut bytes, goes to a strict reader of
single messages.  Turning decimal members into exact decimals happens
afterwards in Spark SQL (``decimals.add_wire_decimal``).

Messages (field number: name):
  Trade:     1 timestamp, 2 order_id, 4 instrument_id, 5 quantity, 6 side, 7 price
  Candle:    1 instrument_id, 2 volume, 4 open, 5 high, 6 low, 7 close, 8 count,
             9 start_time, 10 end_time
  Rolling:   1 instrument_id, 2 trades (repeated Trade), 3 volume, 4 price_change,
             5 open, 6 high, 7 low, 8 close, 9 count, 10 start_time, 11 end_time
  Decimal:   1 unscaled_val, 2 scale
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickframe._workers import ship_by_value

ship_by_value(__name__)

# ---------------------------------------------------------------------------
# Encoding
# ---------------------------------------------------------------------------

VARINT, LENGTH_DELIMITED = 0, 2
# Tag of a decimal's unscaled value; its scale has the next field number.
_INNER_TAG = 1 << 3 | VARINT


def _tag_hex(field: int, wire_type: int) -> str:
    return f"{(field << 3) | wire_type:02X}"


def _varint_hex_sql(expr: str) -> str:
    value = f"cast(({expr}) as bigint)"
    nbytes = f"cast(greatest(1, ceil(length(bin({value})) / 7)) as int)"
    return (f"concat_ws('', transform(sequence(0, {nbytes} - 1), k -> lpad(hex("
            f"(shiftrightunsigned({value}, k * 7) & 127) | if(k < {nbytes} - 1, 128, 0)), 2, '0')))")


def _int_field_sql(field: int, expr: str) -> str:
    """An integer field, left out when zero (int32 values are sign-extended first)."""
    return f"if(cast(({expr}) as bigint) = 0, '', concat('{_tag_hex(field, VARINT)}', {_varint_hex_sql(expr)}))"


def _varint_columns(values: np.ndarray, present: np.ndarray):
    """Base-128 varints of unsigned ``values``, as columns of bytes beside the rows that have each byte."""
    while present.any():
        more = values > 0x7F
        yield (values & 0x7F).astype(np.uint8) | (more * np.uint8(0x80)), present
        values, present = values >> np.uint64(7), present & more


def _field_columns(tag: int, scale: int | None, values: np.ndarray):
    """One field of all messages: an integer, left out when zero, or with a ``scale`` a decimal."""
    every, filled = np.ones(len(values), dtype=bool), values != 0
    body = [(np.uint8(tag if scale is None else _INNER_TAG), filled), *_varint_columns(values, filled)]
    if scale is None:
        return body
    if scale:
        body += [(np.uint8(_INNER_TAG + 8), every), (np.uint8(scale), every)]
    return [(np.uint8(tag), every), (sum((p.astype(np.uint8) for _, p in body), np.zeros(len(values), np.uint8)), every), *body]


def encode_batch(fields: list[tuple[int, int | None]], columns: list[pa.Array]) -> pa.Array:
    """Messages with these ``(tag, scale)`` fields; a row with a NULL has none."""
    rows = len(columns[0])
    valid = np.logical_and.reduce([c.is_valid().to_numpy(zero_copy_only=False) for c in columns])
    parts = [part for (tag, scale), c in zip(fields, columns)
             for part in _field_columns(tag, scale, c.fill_null(0).to_numpy().view(np.uint64))]
    data, present = np.empty((rows, len(parts)), dtype=np.uint8), np.empty((rows, len(parts)), dtype=bool)
    for i, (byte, has) in enumerate(parts):
        data[:, i], present[:, i] = byte, has & valid
    ends = np.concatenate([[0], np.cumsum(present.sum(axis=1))]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), rows, [pa.array(valid).buffers()[1], pa.py_buffer(ends), pa.py_buffer(data[present])])


def _int_field(field: int, expr: str) -> tuple[int, int | None, str]:
    return field << 3 | VARINT, None, expr


def _decimal_field(field: int, unscaled_expr: str, scale: int) -> tuple[int, int | None, str]:
    return field << 3 | LENGTH_DELIMITED, scale, unscaled_expr


def _unscaled_sql(column: str, scale: int) -> str:
    return f"cast({column} * {10 ** scale} as bigint)"


def _message(fields: list[tuple[int, int | None, str]]) -> Column:
    layout = [(tag, scale) for tag, scale, _ in fields]

    def encode(*columns: pa.Array) -> pa.Array:
        return encode_batch(layout, columns)

    return F.arrow_udf(encode, T.BinaryType())(*[F.expr(f"cast(({expr}) as bigint)") for _, _, expr in fields])


def trade_value(ts: str = "ts_ms", order_id: str = "order_id", instrument: str = "instrument_id",
                side: str = "side", price: str = "price", quantity: str = "quantity") -> Column:
    """Trade message bytes; prices go out as ``{price x 100, 2}`` (unscaled convention)."""
    return _message([
        _int_field(1, ts),
        _int_field(2, order_id),
        _int_field(4, instrument),
        _decimal_field(5, _unscaled_sql(quantity, 0), 0),
        _int_field(6, f"if({side} = 'SELL', 1, 0)"),
        _decimal_field(7, _unscaled_sql(price, 2), 2),
    ])


def trade_value_whole(ts: str = "ts_ms", order_id: str = "order_id", instrument: str = "instrument_id",
                      side: str = "side", price: str = "price", quantity: str = "quantity") -> Column:
    """Trade message under the legacy convention: the price member holds the whole value, scale 2.

    Only whole-number prices can be written; others give NULL.
    """
    value = _message([
        _int_field(1, ts),
        _int_field(2, order_id),
        _int_field(4, instrument),
        _decimal_field(5, _unscaled_sql(quantity, 0), 0),
        _int_field(6, f"if({side} = 'SELL', 1, 0)"),
        _decimal_field(7, f"cast({price} as bigint)", 2),
    ])
    return F.when(F.col(price) == F.floor(F.col(price)), value)


def candle_value() -> Column:
    """Candle message bytes from a candles DataFrame."""
    return _message([
        _int_field(1, "instrument_id"),
        _decimal_field(2, _unscaled_sql("volume", 0), 0),
        _decimal_field(4, _unscaled_sql("open", 2), 2),
        _decimal_field(5, _unscaled_sql("high", 2), 2),
        _decimal_field(6, _unscaled_sql("low", 2), 2),
        _decimal_field(7, _unscaled_sql("close", 2), 2),
        _int_field(8, "trade_count"),
        _int_field(9, "start_time"),
        _int_field(10, "end_time"),
    ])


def listed_trade(trade: str) -> Column:
    """An entry of the trade list in a 24-hour statistics message, as hex text; ``trade`` holds ``trade_value`` bytes."""
    return F.expr(f"concat('{_tag_hex(2, LENGTH_DELIMITED)}', {_varint_hex_sql(f'octet_length({trade})')}, hex({trade}))")


def rolling_value(trade_list: str | None = None) -> Column:
    """24-hour statistics message bytes from a rolling DataFrame.

    ``trade_list`` names a column with the joined ``listed_trade`` entries; by default the list is left out.
    """
    measures = [
        _decimal_field(3, _unscaled_sql("volume", 0), 0),
        _decimal_field(4, _unscaled_sql("price_change", 2), 2),
        _decimal_field(5, _unscaled_sql("open", 2), 2),
        _decimal_field(6, _unscaled_sql("high", 2), 2),
        _decimal_field(7, _unscaled_sql("low", 2), 2),
        _decimal_field(8, _unscaled_sql("close", 2), 2),
        _int_field(9, "trade_count"),
        _int_field(10, "start_time"),
        _int_field(11, "end_time"),
    ]
    if trade_list is None:
        return _message([_int_field(1, "instrument_id"), *measures])
    return F.concat(F.expr(f"unhex(concat({_int_field_sql(1, 'instrument_id')}, {trade_list}))"), _message(measures))


# ---------------------------------------------------------------------------
# Decoding (per Arrow batch)
# ---------------------------------------------------------------------------

class WireError(ValueError):
    """The bytes are not a well-formed message."""


_U64 = (1 << 64) - 1


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise WireError("truncated or overlong varint")
        byte = buf[pos]
        pos += 1
        result |= (byte & 0x7F) << shift
        if byte < 0x80:
            return result & _U64, pos
        shift += 7


def _fields(buf: bytes):
    """Yield ``(field number, wire type, value)``; value is an int or a bytes slice."""
    pos, end = 0, len(buf)
    while pos < end:
        key, pos = _read_varint(buf, pos)
        field, wire_type = key >> 3, key & 7
        if field == 0:
            raise WireError("field number 0")
        if wire_type == 0:
            value, pos = _read_varint(buf, pos)
        elif wire_type == 1:
            if pos + 8 > end:
                raise WireError("truncated fixed64")
            value, pos = int.from_bytes(buf[pos:pos + 8], "little"), pos + 8
        elif wire_type == 2:
            length, pos = _read_varint(buf, pos)
            if length > end - pos:
                raise WireError("length past the end")
            value, pos = buf[pos:pos + length], pos + length
        elif wire_type == 5:
            if pos + 4 > end:
                raise WireError("truncated fixed32")
            value, pos = int.from_bytes(buf[pos:pos + 4], "little"), pos + 4
        else:
            raise WireError(f"unsupported wire type {wire_type}")
        yield field, wire_type, value


def _int64(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def _int32(v: int) -> int:
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v >= 1 << 31 else v


def _merge_decimal(buf: bytes, current: tuple[int, int]) -> tuple[int, int]:
    unscaled, scale = current
    for field, wire_type, value in _fields(buf):
        if field == 1:
            if wire_type != 0:
                raise WireError("decimal unscaled_val must be a varint")
            unscaled = _int64(value)
        elif field == 2:
            if wire_type != 0:
                raise WireError("decimal scale must be a varint")
            scale = _int32(value)
    return unscaled, scale


# Field tables: number -> (name, type).  i64/i32/side are varints, dec is a
# nested Decimal, trades a repeated nested Trade.
TRADE_FIELDS = {1: ("ts_ms", "i64"), 2: ("order_id", "i64"), 4: ("instrument_id", "i32"),
                5: ("quantity", "dec"), 6: ("side", "side"), 7: ("price", "dec")}
CANDLE_FIELDS = {1: ("instrument_id", "i32"), 2: ("volume", "dec"), 4: ("open", "dec"), 5: ("high", "dec"),
                 6: ("low", "dec"), 7: ("close", "dec"), 8: ("count", "i32"), 9: ("start_time", "i64"),
                 10: ("end_time", "i64")}
ROLLING_FIELDS = {1: ("instrument_id", "i32"), 2: ("trades", "trades"), 3: ("volume", "dec"),
                  4: ("price_change", "dec"), 5: ("open", "dec"), 6: ("high", "dec"), 7: ("low", "dec"),
                  8: ("close", "dec"), 9: ("count", "i32"), 10: ("start_time", "i64"), 11: ("end_time", "i64")}
MESSAGE_FIELDS = {"trade": TRADE_FIELDS, "candle": CANDLE_FIELDS, "rolling": ROLLING_FIELDS}


def decode_message(buf: bytes, fields: dict) -> dict:
    """Parse one message by proto3 wire rules into plain Python values.

    Fields may come in any order, unknown numbers are skipped, a repeated
    scalar keeps its last value and a repeated nested decimal is merged.
    Absent fields read as 0 (decimals as (0, 0), lists as empty).  Raises
    ``WireError`` for malformed bytes, a wrong wire type on a known field or a
    side other than BUY (0) and SELL (1).
    """
    out = {}
    for name, kind in fields.values():
        out[name] = (0, 0) if kind == "dec" else ([] if kind == "trades" else 0)
    for number, wire_type, value in _fields(buf):
        spec = fields.get(number)
        if spec is None:
            continue
        name, kind = spec
        if kind in ("i64", "i32", "side"):
            if wire_type != 0:
                raise WireError(f"field {number} must be a varint")
            out[name] = _int64(value) if kind == "i64" else _int32(value)
        elif kind == "dec":
            if wire_type != 2:
                raise WireError(f"field {number} must be a nested decimal")
            out[name] = _merge_decimal(value, out[name])
        else:
            if wire_type != 2:
                raise WireError(f"field {number} must be a nested trade")
            out[name].append(decode_message(value, TRADE_FIELDS))
    for name, kind in fields.values():
        if kind == "side" and out[name] not in (0, 1):
            raise WireError("side must be 0 or 1")
    return out


def _raw_trade_struct() -> T.StructType:
    return T.StructType([
        T.StructField("ts_ms", T.LongType()), T.StructField("order_id", T.LongType()),
        T.StructField("instrument_id", T.IntegerType()), T.StructField("side_code", T.IntegerType()),
        T.StructField("price_unscaled", T.LongType()), T.StructField("price_scale", T.IntegerType()),
        T.StructField("quantity_unscaled", T.LongType()), T.StructField("quantity_scale", T.IntegerType()),
    ])


def _raw_columns(fields: dict) -> list[T.StructField]:
    """A column for each member of a message, in field order (decimals as two)."""
    out = []
    for name, ftype in fields.values():
        if ftype == "dec":
            out += [T.StructField(f"{name}_unscaled", T.LongType()), T.StructField(f"{name}_scale", T.IntegerType())]
        elif ftype == "i64":
            out.append(T.StructField(name, T.LongType()))
        elif ftype == "side":
            out.append(T.StructField("side_code", T.IntegerType()))
        elif ftype == "i32":
            out.append(T.StructField(name, T.IntegerType()))
        else:
            out.append(T.StructField(name, T.ArrayType(_raw_trade_struct())))
    return out


def raw_fields(kind: str) -> list[T.StructField]:
    """Output columns of the decoder for one message kind."""
    return _raw_columns(MESSAGE_FIELDS[kind]) + [T.StructField("wire_error", T.StringType())]


def _flatten(decoded: dict, fields: dict) -> dict:
    row = {}
    for name, ftype in fields.values():
        if ftype == "dec":
            row[f"{name}_unscaled"], row[f"{name}_scale"] = decoded[name]
        elif ftype == "side":
            row["side_code"] = decoded[name]
        elif ftype == "trades":
            row[name] = [_flatten(t, TRADE_FIELDS) for t in decoded[name]]
        else:
            row[name] = decoded[name]
    return row


class _Numbers:
    """All varints in a buffer, found at once: where each begins, and its value."""

    def __init__(self, data: np.ndarray):
        self.begins = np.append(0, np.flatnonzero(data < 0x80) + 1)
        sizes = np.diff(self.begins)
        self.values = np.zeros(len(sizes), np.uint64)
        for k in range(10):
            more = np.flatnonzero(sizes > k)
            self.values[more] |= (data[self.begins[more] + k] & np.uint8(0x7F)).astype(np.uint64) << np.uint64(7 * k)
        self.overlong = np.append(0, np.cumsum(sizes > 10))


def _plain_messages(numbers: _Numbers, first: np.ndarray, last: np.ndarray, fields: dict):
    """Decode many messages side by side, one field of each per step.

    Message k is the varints ``first[k]`` to ``last[k]`` (exclusive).  Returns the
    members as rows of a matrix in field order (a decimal has two), the nested
    trades as arrays ``(message, first, last)``, and which messages were understood: those of
    known fields only, each well-formed.  The others are left to ``decode_message``.
    """
    scalar, decimal, listed, sides, width = np.full(128, -1), np.full(128, -1), -1, [], 0
    for number, (_, kind) in fields.items():
        if kind == "trades":
            listed = number << 3 | 2
            continue
        (decimal if kind == "dec" else scalar)[number << 3 | (2 if kind == "dec" else 0)] = width
        sides += [width] if kind == "side" else []
        width += 2 if kind == "dec" else 1
    begins, values = numbers.begins, numbers.values
    members, plain = np.zeros((width, len(first)), np.int64), numbers.overlong[last] == numbers.overlong[first]
    nested, at = [], first.copy()
    ends, base = np.zeros(len(first), np.int64), np.full(len(first), -1)  # the decimal that a message is in
    rows = np.flatnonzero(plain & (at < last))
    while len(rows):
        t, inside = at[rows], base[rows]
        ok = t + 1 < last[rows]
        t = np.where(ok, t, 0)
        tag, value = np.minimum(values[t], 127).astype(np.int64), values[np.minimum(t + 1, len(values) - 1)]
        member = np.where(inside < 0, scalar[tag], np.where((tag == 8) | (tag == 16), inside + (tag == 16), -1))
        has = ok & (member >= 0)
        members[member[has], rows[has]] = value[has].view(np.int64)
        after, stop = t + 2, begins[np.minimum(t + 2, len(begins) - 1)]
        limit = begins[last[rows]]
        opens = ok & (inside < 0) & ((decimal[tag] >= 0) | (tag == listed)) & (value <= (limit - stop).clip(0).astype(np.uint64))
        ending = stop + np.where(opens, value, 0).astype(np.int64)
        whole = opens & (tag == listed)
        if whole.any():
            beyond = np.searchsorted(begins, ending[whole])
            nested.append((rows[whole], after[whole], beyond))
            ok[np.flatnonzero(whole)[begins[beyond] != ending[whole]]] = False
            after[whole] = beyond
        starts = opens & (tag != listed)
        base[rows[starts]], ends[rows[starts]] = decimal[tag[starts]], ending[starts]
        within = base[rows] >= 0
        position = begins[np.minimum(after, len(begins) - 1)]
        ok &= (has | opens) & ~(within & (position > ends[rows]))
        base[rows[within & (position >= ends[rows])]] = -1
        at[rows] = after
        plain[rows[~ok]] = False
        rows = rows[ok & (after < last[rows])]
    for side in sides:
        plain &= (members[side].astype(np.int32) >> 1) == 0
    return members, [np.concatenate(x) for x in zip(*nested)] if nested else [np.zeros(0, np.int64)] * 3, plain


def _member_arrays(members: np.ndarray, names: list[str], types: dict[str, pa.DataType]) -> list[pa.Array]:
    return [pa.array(row.astype(np.int32) if types[name] == pa.int32() else row) for name, row in zip(names, members)]


def _decode_plain(values: pa.Array, fields: dict, types: dict[str, pa.DataType]) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Columns of the messages in ``values`` (no NULLs) that need no closer look, and their positions."""
    if not len(values):
        return {}, np.zeros(0, np.int64)
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    # A message that ends within a varint would run into the next one.
    cut = np.flatnonzero(np.diff(offsets) > 0)
    cut = cut[data[offsets[cut + 1] - 1] >= 0x80]
    if len(cut):
        rest = np.delete(np.arange(len(values)), cut)
        columns, kept = _decode_plain(values.take(pa.array(rest)), fields, types)
        return columns, rest[kept]
    numbers = _Numbers(data)
    edges = np.searchsorted(numbers.begins, offsets)
    members, (owner, first, last), plain = _plain_messages(numbers, edges[:-1], edges[1:], fields)
    scalars = [f.name for f in _raw_columns(fields) if f.name != "trades"]
    columns = {}
    if any(kind == "trades" for _, kind in fields.values()):
        listed, deeper, fine = _plain_messages(numbers, first, last, TRADE_FIELDS)
        plain[owner[~fine]] = False
        order = np.flatnonzero(plain[owner])
        order = order[np.argsort(owner[order], kind="stable")]
        members_of = {f.name: f.type for f in types["trades"].value_type}
        inner = dict(zip(names := [f.name for f in _raw_columns(TRADE_FIELDS)], _member_arrays(listed[:, order], names, members_of)))
        sizes = np.bincount(owner[order], minlength=len(plain))[plain]
        entries = pa.StructArray.from_arrays([inner[n] for n in members_of], fields=list(types["trades"].value_type))
        columns["trades"] = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), entries, type=types["trades"])
    kept = np.flatnonzero(plain)
    return columns | dict(zip(scalars, _member_arrays(members[:, kept], scalars, types))), kept


def _decode_closely(values: list[bytes | None], fields: dict | None) -> tuple[list[dict], list[str | None]]:
    rows, errors = [], []
    for value in values:
        row, error = {}, "null_value" if value is None else "undecodable"
        if value is not None and fields is not None:
            try:
                row, error = _flatten(decode_message(value, fields), fields), None
            except WireError:
                pass
        rows.append(row)
        errors.append(error)
    return rows, errors


def _decoder(kind_of, value_col: str, out_schema: T.StructType, added: list[str]):
    """A function over Arrow batches that appends the columns ``added``; ``kind_of(batch)`` gives each row's message kind."""

    def decode_batches(batches):
        schema = to_arrow_schema(out_schema)
        types = {name: schema.field(name).type for name in added}
        for batch in batches:
            values, kinds = batch.column(value_col), kind_of(batch)
            parts, places = [], []

            def add(columns: dict[str, pa.Array], at: np.ndarray) -> None:
                parts.append(pa.table({n: columns.get(n, pa.nulls(len(at), t)) for n, t in types.items()}))
                places.append(at)

            for kind in set(kinds.tolist()):
                at, fields = np.flatnonzero(kinds == kind), MESSAGE_FIELDS.get(kind)
                if fields is not None:
                    there = at[values.take(pa.array(at)).is_valid().to_numpy(zero_copy_only=False)]
                    columns, kept = _decode_plain(values.take(pa.array(there)), fields, types)
                    add(columns, there[kept])
                    at = np.setdiff1d(at, there[kept])
                rows, errors = _decode_closely(values.take(pa.array(at)).to_pylist(), fields)
                add({n: pa.array([r.get(n) for r in rows], t) for n, t in types.items() if n != "wire_error"} | {"wire_error": pa.array(errors, pa.string())}, at)
            if parts:
                decoded = pa.concat_tables(parts).take(pa.array(np.argsort(np.concatenate(places)))).combine_chunks()
                columns = [decoded[f.name].combine_chunks() if f.name in types else batch.column(f.name) for f in schema]
                yield from pa.Table.from_arrays(columns, schema=schema).to_batches()

    return decode_batches


def decode_market_records(df: DataFrame, kind_col: str = "kind", value_col: str = "value") -> DataFrame:
    """Decode changelog values whose message kind ('candle' or 'rolling') is in ``kind_col``.

    Adds the raw fields of the 24-hour statistics message (a superset of the
    candle's); fields a candle lacks are NULL.
    """
    added = raw_fields("rolling")
    out_schema = T.StructType(list(df.schema.fields) + added)
    kind_of = lambda batch: np.array([k if k in ("candle", "rolling") else "" for k in batch.column(kind_col).to_pylist()], object)
    return df.mapInArrow(_decoder(kind_of, value_col, out_schema, [f.name for f in added]), out_schema)


def decode_records(df: DataFrame, kind: str, value_col: str = "value") -> DataFrame:
    """Append the raw decoded fields of ``value_col`` (a ``kind`` message) to ``df``.

    Adds one column per scalar field, ``<name>_unscaled``/``<name>_scale`` per
    decimal, and ``wire_error``: 'null_value', 'undecodable' or NULL.  Select
    the columns you need before calling; every column is passed through.
    """
    added = raw_fields(kind)
    out_schema = T.StructType(list(df.schema.fields) + added)
    kind_of = lambda batch: np.full(batch.num_rows, kind, object)
    return df.mapInArrow(_decoder(kind_of, value_col, out_schema, [f.name for f in added]), out_schema)
