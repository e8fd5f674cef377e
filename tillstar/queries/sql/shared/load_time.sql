TIMESTAMP '2025-10-01 02:00:00'
