"""Structured Streaming jobs over the broker topics.

Sources are a Kafka topic or a folder of landed broker files with the same
columns; every sink is idempotent (insert-if-absent by key, or a merge into
a versioned snapshot), so at-least-once delivery and restarts from the
checkpoint neither lose nor repeat rows.
"""
