SELECT DATE '2024-01-30' AS as_of, * FROM (${audit_findings})
