"""Structured Streaming jobs built from the batch operators.

All jobs read landed logs as file streams from the first file, keep their
progress in a checkpoint, and write idempotently, so a restart after a stop
neither loses nor repeats output. Kafka-shaped logs (key, value, partition,
offset) are the interface; a Kafka source has the same schema.
"""
