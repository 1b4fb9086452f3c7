"""Data sources and sinks: topics, tables and the raw archive."""
