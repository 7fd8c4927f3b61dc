WITH rows AS (SELECT DISTINCT * FROM invoice_landing),
marked AS (
    SELECT *, lag((invoice_id, customer_id, payer_id, amount, currency, status, invoice_date, date_created, date_modified, memo))
        OVER (PARTITION BY invoice_id ORDER BY run_id, loaded_at, customer_id NULLS FIRST, payer_id NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST, status NULLS FIRST, invoice_date NULLS FIRST, date_created NULLS FIRST, date_modified NULLS FIRST, memo NULLS FIRST) AS before
    FROM rows
),
versions AS (
    SELECT * FROM marked
    WHERE before IS DISTINCT FROM (invoice_id, customer_id, payer_id, amount, currency, status, invoice_date, date_created, date_modified, memo)
)
SELECT invoice_id, customer_id, payer_id, amount, currency, status, invoice_date, date_created, date_modified, memo,
    CAST(row_number() OVER w AS INTEGER) AS version_no, loaded_at AS valid_from,
    lead(loaded_at) OVER w AS valid_to, lead(run_id) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY invoice_id ORDER BY run_id, loaded_at, customer_id NULLS FIRST, payer_id NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST, status NULLS FIRST, invoice_date NULLS FIRST, date_created NULLS FIRST, date_modified NULLS FIRST, memo NULLS FIRST)
