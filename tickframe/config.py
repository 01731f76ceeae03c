"""Constants of the market data model.

Window sizes and the trailing span are defaults; every operator takes them as
parameters.
"""

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Topic names of the trade log and of the two aggregate changelogs.
TRADE_TOPIC = "xch.fills.v2"
CANDLE_TOPIC = "xch.bars.minute.v2"
ROLLING_TOPIC = "xch.stats.day.v2"

# Number of partitions of every log topic; a record of instrument i lives in
# partition i mod LOG_PARTITIONS.
LOG_PARTITIONS = 12

# Feed message kinds.
KIND_CANDLE = "candle"
KIND_ROLLING = "rolling"
