WITH cur AS (
  SELECT value FROM keylog WHERE table_name = 'db2.invoice' AND name = 'invoice_id'
  QUALIFY row_number() OVER (ORDER BY date_created DESC, run_id DESC, value DESC) = 1),
b AS (SELECT min(invoice_id) AS lo, max(invoice_id) AS hi FROM invoice),
s AS (SELECT (SELECT value FROM cur) AS key_cursor, lo, hi, coalesce((SELECT value FROM cur), lo - 1) AS start FROM b)
SELECT 'db2.invoice' AS table_name, key_cursor, lo AS min_key, hi AS max_key, 250000 AS span,
  greatest(0, hi - start) AS keys_remaining,
  (SELECT count(*) FROM invoice WHERE invoice_id > start) AS rows_remaining,
  CAST(ceil(greatest(0, hi - start) / 250000) AS BIGINT) AS runs_remaining
FROM s
