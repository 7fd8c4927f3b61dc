WITH v AS (SELECT invoice_id, count(*) AS n_versions FROM (SELECT DISTINCT invoice_id, customer_id, payer_id, amount, currency, status, invoice_date, date_created, date_modified, memo FROM invoice_landing) GROUP BY invoice_id)
SELECT l.invoice_id, count(*) AS n_rows, any_value(v.n_versions) AS n_versions, count(DISTINCT run_id) AS n_runs,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  (count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END)) > 1 AS amount_changed
FROM invoice_landing l JOIN v ON l.invoice_id = v.invoice_id GROUP BY l.invoice_id
