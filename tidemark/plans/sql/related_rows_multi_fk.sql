SELECT p.* FROM person p WHERE EXISTS (
  SELECT 1 FROM invoice i, (SELECT max(invoice_id) AS hi FROM invoice) b
  WHERE p.person_id IN (i.customer_id, i.payer_id) AND i.invoice_id > b.hi - 100000 AND i.invoice_id <= b.hi)
