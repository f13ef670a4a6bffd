"""End-to-end audit pipelines that read a source, run the checks, and write findings and reports."""
