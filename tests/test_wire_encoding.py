"""Batches of messages are written side by side; each must read back as its own fields."""

import pyarrow as pa

from tickframe.functions import wire


def test_batches_of_messages_hold_each_rows_fields():
    numbers = [0, 1, 127, 128, 300, -1, 2**56, 2**63 - 1, -(2**63), None]
    messages = wire.encode_batch([(1 << 3, None), (5 << 3 | 2, 0), (7 << 3 | 2, 2)], [pa.array(numbers, pa.int64())] * 3).to_pylist()
    assert messages[0] == b"\x2a\x00\x3a\x02\x10\x02"
    assert messages[4] == b"\x08\xac\x02\x2a\x03\x08\xac\x02\x3a\x05\x08\xac\x02\x10\x02"
    assert messages[-1] is None
    for number, message in zip(numbers[:-1], messages):
        fields = wire.decode_message(message, wire.TRADE_FIELDS)
        assert fields["ts_ms"] == number
        assert [fields["quantity"], fields["price"]] == [(number, 0), (number, 2)]
