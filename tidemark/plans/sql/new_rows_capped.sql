SELECT i.* FROM invoice i, (SELECT min(invoice_id) - 1 AS lo, max(invoice_id) AS hi FROM invoice) b
WHERE i.invoice_id > b.lo AND i.invoice_id <= least(b.hi, b.lo + 250000)
