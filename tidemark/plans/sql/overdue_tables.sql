SELECT table_name, max(date_created) AS last_sync, count(DISTINCT name) AS n_cursors FROM keylog
GROUP BY table_name HAVING max(date_created) <= TIMESTAMP '2024-12-30 00:00:00'
