"""Incremental loading of ledger dumps with Structured Streaming."""
