"""Ledger repairs, either applied to a copy or only proposed. The source is never modified."""
