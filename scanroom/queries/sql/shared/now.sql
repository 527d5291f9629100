TIMESTAMP '2024-02-15 12:00:00'
