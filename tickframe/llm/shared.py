"""Helpers that several corpus operators use: saved tables, word splitting and a bounded id filter."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe._workers import ship_by_value
from tickframe.session import fresh_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Bits of the id filter, and bits in each of its words.
FILTER_BITS = 1 << 24
WORD_BITS = 64


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it as read from there.

    Cuts the lineage: later jobs read the files, also after executors are lost.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; none for None."""
    return text.lower().split() if text else []


def split_texts(column: pa.Array) -> pa.ListArray:
    """The words of each text between ASCII white space, and an empty one as its end; None is an empty text."""
    closed = pc.binary_join_element_wise(column.fill_null(""), *pa.array([" ", ""], column.type))
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(closed))


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most ``rows`` rows each, so that few texts are in memory as Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def forget_late(memory: dict, most: int) -> None:
    """Keep a memory at ``most`` keys: beyond that, only the half met first stays, which has nearly all frequent words."""
    if len(memory) > most:
        for key in list(memory)[most // 2:]:
            del memory[key]


def texts(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column; None stays None."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def _filter_word(key):
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def probably_in(df: DataFrame, key: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the one column of ``ids``; drops most others, never one that is in it.

    With ``how="left_anti"``, the other rows: none of them is in ``ids``.

    The ids are folded into a bit map of fixed size (2 MB of bits in at most
    262,144 rows), so it can be broadcast however many ids there are.  A join
    on the id decides exactly afterwards and then shuffles few rows.
    """
    bit = _filter_word(F.col(ids.columns[0]))
    bits = ids.select(bit.alias("b")).groupBy(F.floor(F.col("b") / WORD_BITS).alias("_filter_row")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(b % {WORD_BITS} as int)))").alias("_filter_bits"))
    own = _filter_word(df[key])
    hit = F.expr("_filter_bits").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), (own % WORD_BITS).cast("int"))) != 0
    return df.join(F.broadcast(bits), (F.floor(own / WORD_BITS) == F.col("_filter_row")) & hit, how)


def without_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the one column of ``ids``; only rows that may be in it are shuffled."""
    ids = saved(ids.toDF("_id").distinct(), "ids")
    doubtful = probably_in(df, key, ids)
    return probably_in(df, key, ids, "left_anti").union(doubtful.join(ids, doubtful[key] == ids["_id"], "left_anti"))


ship_by_value(__name__)
