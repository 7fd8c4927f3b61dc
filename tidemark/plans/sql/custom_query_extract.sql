SELECT i.* FROM invoice i, (SELECT max(invoice_id) AS nxt FROM invoice) b
WHERE i.status = 'paid' AND i.invoice_id > b.nxt - 200000 AND i.invoice_id <= b.nxt
