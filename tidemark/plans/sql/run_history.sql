WITH k AS (SELECT DISTINCT * FROM keylog WHERE table_name IN (SELECT table_name FROM table_defs)),
r AS (SELECT k.table_name, k.run_id, max(k.date_created) AS committed_at,
        max(CASE WHEN k.name = d.pk THEN k.value END) AS key_cursor
      FROM k JOIN table_defs d ON k.table_name = d.table_name GROUP BY k.table_name, k.run_id)
SELECT table_name, run_id, committed_at, key_cursor,
  key_cursor - lag(key_cursor) OVER (PARTITION BY table_name ORDER BY committed_at, run_id) AS key_advance
FROM r
