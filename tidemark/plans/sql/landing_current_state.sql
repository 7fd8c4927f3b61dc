SELECT * FROM invoice_landing
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY run_id DESC NULLS LAST, loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, payer_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, invoice_date DESC NULLS LAST, date_created DESC NULLS LAST, date_modified DESC NULLS LAST, memo DESC NULLS LAST) = 1
