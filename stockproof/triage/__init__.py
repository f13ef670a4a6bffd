"""Triage of audit findings: financial impact, grouping of related findings and root cause analysis."""
