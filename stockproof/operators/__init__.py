"""Skew-resistant relational operators with no ledger-specific logic."""
