SELECT a.id AS audit_id, a.value AS invoice_id, a.date_created AS audited_at, v.run_id, v.loaded_at, v.amount, v.status
FROM auditlog a LEFT JOIN invoice_landing v ON v.invoice_id = a.value AND v.loaded_at <= a.date_created
WHERE a.table_name = 'db2.invoice' AND a.col_name = 'invoice_id'
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY v.loaded_at DESC NULLS LAST, v.run_id DESC NULLS LAST,
  v.amount DESC NULLS LAST, v.status DESC NULLS LAST) = 1
