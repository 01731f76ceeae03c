"""Sources and sinks: table readers, the Kafka-shaped logs and upsert tables."""
