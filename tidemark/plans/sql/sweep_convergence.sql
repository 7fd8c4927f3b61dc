SELECT * FROM person WHERE date_modified > TIMESTAMP '2024-06-01 00:00:00'
  AND date_modified <= TIMESTAMP '2025-01-01 00:00:00'
