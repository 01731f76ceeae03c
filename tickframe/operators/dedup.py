"""Removing landed-twice copies.

Copies share their key and are identical, so one hash exchange on the key
is enough; the first row of each key is kept.  The exchange is on a key that
is unique per record, so no single value can create a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LOG_RECORD_KEY = ["topic", "partition", "offset"]


def dedup_trades(trades: DataFrame) -> DataFrame:
    """The clean trade history: each ``seq`` once, every other trade kept as it is."""
    return trades.dropDuplicates(["seq"])


def dedup_requests(requests: DataFrame) -> DataFrame:
    """Each order request once (copies share ``request_id``)."""
    return requests.dropDuplicates(["request_id"])


def dedup_records(records: DataFrame) -> DataFrame:
    """Each log record once (copies share topic, partition and offset)."""
    return records.dropDuplicates(LOG_RECORD_KEY)
