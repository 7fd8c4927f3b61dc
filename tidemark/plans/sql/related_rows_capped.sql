SELECT p.* FROM person p WHERE EXISTS (
  SELECT 1 FROM invoice i, (SELECT max(invoice_id) - 400000 AS lo, max(invoice_id) AS hi FROM invoice) b
  WHERE i.customer_id = p.person_id AND b.lo < b.hi AND i.invoice_id > b.lo AND i.invoice_id <= least(b.hi, b.lo + 250000))
