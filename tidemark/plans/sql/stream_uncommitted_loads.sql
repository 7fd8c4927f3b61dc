WITH loads AS (SELECT table_name, date_created AS loaded_at, date_created + INTERVAL 2 DAY AS deadline, count(*) AS n_rows FROM auditlog GROUP BY ALL)
SELECT * FROM loads l WHERE deadline < TIMESTAMP '2025-01-01 00:00:00' AND NOT EXISTS (
  SELECT 1 FROM sync_log s WHERE s.table_name = l.table_name AND s.date_created BETWEEN l.loaded_at AND l.deadline)
