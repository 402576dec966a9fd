"""Structured Streaming jobs: topics, the task ledger and incremental loads."""
