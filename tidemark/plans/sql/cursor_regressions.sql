SELECT table_name, name, run_id, date_created, value, previous_value FROM (
  SELECT *, lag(value) OVER (PARTITION BY table_name, name ORDER BY date_created, run_id, value) AS previous_value
  FROM (SELECT DISTINCT * FROM keylog)) WHERE value < previous_value
