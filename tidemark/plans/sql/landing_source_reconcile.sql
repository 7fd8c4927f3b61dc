WITH d AS (SELECT * FROM invoice_landing
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY run_id DESC NULLS LAST, loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, payer_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, invoice_date DESC NULLS LAST, date_created DESC NULLS LAST, date_modified DESC NULLS LAST, memo DESC NULLS LAST) = 1)
SELECT coalesce(s.invoice_id, d.invoice_id) AS invoice_id,
  CASE WHEN d.invoice_id IS NULL THEN 'not_landed' WHEN s.invoice_id IS NULL THEN 'not_in_source' ELSE 'different' END AS problem,
  d.run_id AS landed_run_id
FROM invoice s FULL OUTER JOIN d ON s.invoice_id = d.invoice_id
WHERE d.invoice_id IS NULL OR s.invoice_id IS NULL OR s.customer_id IS DISTINCT FROM d.customer_id OR s.payer_id IS DISTINCT FROM d.payer_id OR s.amount IS DISTINCT FROM d.amount OR s.currency IS DISTINCT FROM d.currency OR s.status IS DISTINCT FROM d.status OR s.invoice_date IS DISTINCT FROM d.invoice_date OR s.date_created IS DISTINCT FROM d.date_created OR s.date_modified IS DISTINCT FROM d.date_modified OR s.memo IS DISTINCT FROM d.memo
