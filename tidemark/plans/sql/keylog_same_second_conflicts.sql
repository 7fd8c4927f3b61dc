SELECT table_name, name, date_created, count(DISTINCT value) AS n_values, count(DISTINCT run_id) AS n_runs,
  arg_max(value, (run_id, value)) AS chosen_value FROM keylog GROUP BY ALL HAVING count(DISTINCT value) >= 2
