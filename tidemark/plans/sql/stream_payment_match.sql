SELECT p.payment_id, p.invoice_id, p.amount, p.paid_on, i.customer_id FROM payment_feed p JOIN invoice i ON i.invoice_id = p.invoice_id
