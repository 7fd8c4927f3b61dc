SELECT i.invoice_id, i.customer_id, i.amount, i.invoice_date, p.country_code
FROM invoice i LEFT JOIN person p ON p.person_id = i.customer_id WHERE i.status = 'paid'
