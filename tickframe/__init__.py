"""tickframe: market trade analytics on Apache Spark.

Orders are validated into exact-decimal trades; trades become one-minute (or
any size) candlesticks and trailing 24-hour statistics; both are published as
keyed changelogs in Kafka record shape and rendered as a JSON feed for
subscribers.  Everything is a DataFrame job: batch over tables for history,
Structured Streaming for live data.
"""

__version__ = "0.1.0"
