"""Readers of the landed tables and broker topics, and the table sinks."""
