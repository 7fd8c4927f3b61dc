SELECT max(invoice_id) AS invoice_id FROM invoice WHERE status = 'paid'
