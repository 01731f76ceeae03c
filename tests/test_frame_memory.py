"""What the per-instrument folds hold in memory: packed trades of the frame, not all that arrives."""

import tracemalloc

import pandas as pd
import pyarrow as pa

from tickframe.config import DAY_MS
from tickframe.operators.rolling import _legacy_fold

ROWS = 2_000


class _State:
    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def _peak(run) -> int:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _trades(chunk: int, step_ms: int) -> dict:
    seqs = range(chunk * ROWS, (chunk + 1) * ROWS)
    return {"instrument_id": [7] * ROWS, "seq": list(seqs), "ts_ms": [10**12 + s * step_ms for s in seqs], "price_c": [10**6 + s for s in seqs],
            "quantity_c": [10**6 + s for s in seqs]}


def test_legacy_replay_packs_its_trade_list():
    def run():
        for _ in _legacy_fold(DAY_MS)(pa.RecordBatch.from_pydict(_trades(i, 1)) for i in range(100)):
            pass

    assert _peak(run) < 100 * ROWS * 64
