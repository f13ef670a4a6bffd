"""The five integrity checks, their findings and the report."""
