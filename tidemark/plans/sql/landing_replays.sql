SELECT invoice_id, run_id, loaded_at, previous_run_id FROM (
  SELECT invoice_id, run_id, loaded_at, lag(run_id) OVER w AS previous_run_id,
    (row_number() OVER w > 1) AND customer_id IS NOT DISTINCT FROM lag(customer_id) OVER w AND payer_id IS NOT DISTINCT FROM lag(payer_id) OVER w AND amount IS NOT DISTINCT FROM lag(amount) OVER w AND currency IS NOT DISTINCT FROM lag(currency) OVER w AND status IS NOT DISTINCT FROM lag(status) OVER w AND invoice_date IS NOT DISTINCT FROM lag(invoice_date) OVER w AND date_created IS NOT DISTINCT FROM lag(date_created) OVER w AND date_modified IS NOT DISTINCT FROM lag(date_modified) OVER w AND memo IS NOT DISTINCT FROM lag(memo) OVER w AS is_repeat
  FROM invoice_landing WINDOW w AS (PARTITION BY invoice_id ORDER BY run_id, loaded_at, customer_id NULLS FIRST, payer_id NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST, status NULLS FIRST, invoice_date NULLS FIRST, date_created NULLS FIRST, date_modified NULLS FIRST, memo NULLS FIRST))
WHERE is_repeat
