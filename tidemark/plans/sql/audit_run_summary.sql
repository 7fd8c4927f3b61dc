SELECT table_name, date_created AS loaded_at, min(col_name) AS col_name, count(*) AS n_rows,
  count(DISTINCT value) AS n_keys, min(value) AS min_key, max(value) AS max_key FROM auditlog GROUP BY table_name, date_created
