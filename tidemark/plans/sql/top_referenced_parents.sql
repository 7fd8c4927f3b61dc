WITH n AS (SELECT customer_id AS person_id, count(*) AS n_invoices FROM invoice
  WHERE customer_id IN (SELECT person_id FROM person) GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY n_invoices DESC, person_id) AS INTEGER) AS rank, person_id, n_invoices,
  n_invoices / (SELECT count(*) FROM invoice) AS share FROM n ORDER BY n_invoices DESC, person_id LIMIT 20
