WITH latest AS (SELECT * FROM invoice_landing QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY run_id DESC, loaded_at DESC,
  amount DESC NULLS LAST, customer_id DESC NULLS LAST, currency DESC NULLS LAST) = 1)
SELECT customer_id, currency, count(*) AS n_invoices, sum(amount)::DECIMAL(28,2) AS total_amount FROM latest WHERE customer_id IS NOT NULL GROUP BY ALL
