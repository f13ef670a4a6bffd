"""Checks beyond the five nightly ones: totals, foreign keys, denormalized fields, numbering and closed months."""
