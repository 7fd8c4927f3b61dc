SELECT table_name, col_name, value AS key_value, count(*) AS n_loads,
  min(date_created) AS first_loaded, max(date_created) AS last_loaded FROM auditlog GROUP BY ALL HAVING count(*) > 1
