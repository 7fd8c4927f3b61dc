WITH b AS (SELECT min(invoice_id) - 1 AS k0, max(invoice_id) AS m FROM invoice),
r AS (SELECT CAST(floor((invoice_id - b.k0 - 1) / 250000) AS BIGINT) + 1 AS run_no FROM invoice, b)
SELECT run_no, b.k0 + (run_no - 1) * 250000 AS key_lo, least(b.m, b.k0 + run_no * 250000) AS key_hi, count(*) AS n_rows
FROM r, b GROUP BY run_no, b.k0, b.m
