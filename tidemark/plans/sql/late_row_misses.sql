WITH k AS (SELECT value, date_created FROM keylog WHERE table_name = 'db2.invoice' AND name = 'invoice_id'
  QUALIFY row_number() OVER (ORDER BY date_created DESC, run_id DESC, value DESC) = 1)
SELECT i.invoice_id, i.date_created, i.date_modified IS NOT NULL AS updated FROM invoice i, k
WHERE i.invoice_id <= k.value AND i.date_created > k.date_created
