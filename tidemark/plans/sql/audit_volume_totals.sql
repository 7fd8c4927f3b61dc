WITH log AS (SELECT *, date_created::DATE AS day, date_trunc('month', date_created)::DATE AS month FROM auditlog)
SELECT table_name, month, day, count(*) AS n_rows, count(DISTINCT (table_name, value)) AS n_keys, count(DISTINCT (table_name, date_created)) AS n_loads
FROM log GROUP BY GROUPING SETS ((table_name, month, day), (table_name, month), (table_name), (month, day), (month), ())
HAVING count(*) > 0
