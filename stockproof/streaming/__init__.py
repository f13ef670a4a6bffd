"""Structured Streaming checks that run as the ledger changes, rather than in a nightly batch."""
