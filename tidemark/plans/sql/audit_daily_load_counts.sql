SELECT table_name, CAST(date_created AS DATE) AS day, count(*) AS n_rows,
  count(DISTINCT value) AS n_keys, count(DISTINCT date_created) AS n_loads FROM auditlog GROUP BY ALL
