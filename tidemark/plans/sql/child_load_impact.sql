WITH log AS (SELECT DISTINCT * FROM sync_log),
runs AS (SELECT *, lag(value) OVER w AS before, row_number() OVER w AS nth FROM log
  WINDOW w AS (PARTITION BY table_name, name ORDER BY date_created, run_id)),
ranges AS (SELECT table_name, name, run_id, coalesce(before, -1000000000000) AS lo,
  CASE WHEN nth = 1 OR max_record_pull IS NULL THEN value ELSE least(value, before + max_record_pull) END AS hi FROM runs),
edges AS (SELECT r.relation_name, r.parent_table, r.target_table, d.pk, replace(r.target_table, '.', '_') || '_' || d.pk AS name
  FROM relations r JOIN table_defs d ON d.table_name = r.target_table WHERE r.enabled),
keys AS (SELECT 'db1.person_name' AS child, person_name_id AS k FROM person_name
  UNION ALL SELECT 'db2.invoice', invoice_id FROM invoice),
pairs AS (SELECT e.relation_name, e.target_table AS child, p.run_id AS parent_run_id, c.run_id AS child_run_id,
  greatest(p.lo, c.lo) AS lo, least(p.hi, c.hi) AS hi
  FROM edges e JOIN ranges p ON p.table_name = e.parent_table AND p.name = e.name
  JOIN ranges c ON c.table_name = e.target_table AND c.name = e.pk AND greatest(p.lo, c.lo) < least(p.hi, c.hi))
SELECT relation_name, parent_run_id, child_run_id, count(*) AS n_child_rows
FROM pairs JOIN keys ON keys.child = pairs.child AND k > lo AND k <= hi GROUP BY ALL
