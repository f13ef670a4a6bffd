SELECT day::DATE AS as_of FROM generate_series(DATE '2023-09-01', DATE '2024-01-30', INTERVAL 1 DAY) days(day)
