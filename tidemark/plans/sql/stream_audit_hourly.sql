SELECT table_name, date_trunc('hour', date_created) AS hour, count(*) AS n_rows, count(DISTINCT value) AS n_keys
FROM auditlog GROUP BY ALL
