"""Upsert tables on plain Parquet.

A table is a folder of write folders (``write_id=N``).  Each upsert writes
only its rows into a new write folder; reading takes, per key, the row of
the newest version (an optional version column such as a log offset, then
the write id).  A row may be a tombstone that deletes its key.

Re-running a write with the same id overwrites only its own folder, so a
replayed streaming batch or a retried job never applies twice.  The cost of
a write is the size of the change, not of the table; the
history of many writes is folded at read time by one aggregation.  A write
holds each key once, so a table written once is read as it is.  Where a
table format with MERGE (such as Delta Lake) is installed it is the natural
replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

WRITE_COL = "write_id"
DELETED_COL = "_deleted"


class UpsertTable:
    """A keyed table stored as write folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], version_col: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.version_col = version_col

    def _history(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def last_write_id(self) -> int:
        history = self._history()
        if history is None:
            return -1
        value = history.agg(F.max(WRITE_COL)).first()[0]
        return -1 if value is None else int(value)

    def current(self, schema_like: DataFrame | None = None, where=None) -> DataFrame:
        """The table's rows: the newest row per key, tombstones removed.

        ``where`` keeps the scan to some rows; use it only on columns that all versions of a key share.
        """
        history = self._history()
        if history is None:
            if schema_like is None:
                raise FileNotFoundError(self.path)
            return schema_like.limit(0)
        files = history.inputFiles()
        if where is not None:
            history = history.where(where)
        if len({file.rsplit(f"{WRITE_COL}=", 1)[1].split("/")[0] for file in files}) == 1:
            return history.where(~F.coalesce(F.col(DELETED_COL), F.lit(False))).select(
                *self.keys, *[c for c in history.columns if c not in (*self.keys, WRITE_COL, DELETED_COL)])
        order = [self.version_col, WRITE_COL] if self.version_col else [WRITE_COL]
        payload = [c for c in history.columns if c not in self.keys and c != WRITE_COL]
        latest = history.groupBy(*self.keys).agg(
            F.max_by(F.struct(*payload), F.struct(*order)).alias("_row"))
        rows = latest.where(~F.coalesce(F.col(f"_row.{DELETED_COL}"), F.lit(False)))
        return rows.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in payload if c != DELETED_COL])

    def upsert(self, rows: DataFrame, write_id: int | None = None, deleted_col: str | None = None,
               only_changes: bool = False) -> int:
        """Write ``rows`` as one new version of their keys; returns the write id used.

        ``deleted_col`` names an optional boolean column of ``rows`` marking
        tombstones (rows that delete their key).
        ``only_changes`` first drops rows equal to the current ones, so a
        rerun on the same input writes nothing new.
        """
        if write_id is None:
            write_id = self.last_write_id() + 1
        if only_changes and self._history() is not None:
            current = self.current()
            cols = [c for c in rows.columns]
            cond = None
            for c in cols:
                term = rows[c].eqNullSafe(current[c])
                cond = term if cond is None else cond & term
            rows = rows.join(current, cond, "left_anti")
        if deleted_col:
            marked = rows.withColumnRenamed(deleted_col, DELETED_COL)
        else:
            marked = rows.withColumn(DELETED_COL, F.lit(False))
        marked.write.mode("overwrite").parquet(f"{self.path}/{WRITE_COL}={write_id}")
        return write_id
