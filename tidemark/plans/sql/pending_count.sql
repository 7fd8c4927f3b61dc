WITH cur AS (
  SELECT table_name, name, value FROM keylog
  QUALIFY row_number() OVER (PARTITION BY table_name, name ORDER BY date_created DESC, run_id DESC, value DESC) = 1),
c AS (SELECT
  (SELECT value FROM cur WHERE table_name = 'db1.person' AND name = 'person_id') AS pk,
  (SELECT value FROM cur WHERE table_name = 'db1.person' AND name = 'date_modified') AS pu,
  (SELECT value FROM cur WHERE table_name = 'db1.person' AND name = 'db1_person_name_person_name_id') AS pe1,
  (SELECT value FROM cur WHERE table_name = 'db1.person' AND name = 'db2_invoice_invoice_id') AS pe2,
  (SELECT value FROM cur WHERE table_name = 'db1.person_name' AND name = 'person_name_id') AS nk,
  (SELECT value FROM cur WHERE table_name = 'db2.invoice' AND name = 'invoice_id') AS ik,
  (SELECT value FROM cur WHERE table_name = 'db2.invoice' AND name = 'increment_date_modified_invoice_id') AS isw,
  (SELECT value FROM cur WHERE table_name = 'db2.invoice' AND name = 'date_modified') AS iu,
  (SELECT value FROM cur WHERE table_name = 'db2.invoice' AND name = 'date_modified_next') AS iv,
  (SELECT min(person_id) FROM person) AS pmin, (SELECT max(person_id) FROM person) AS pmax,
  (SELECT min(person_name_id) FROM person_name) AS nmin, (SELECT max(person_name_id) FROM person_name) AS nmax,
  (SELECT min(invoice_id) FROM invoice) AS imin, (SELECT max(invoice_id) FROM invoice) AS imax,
  1735689600000 AS clock_ms, 250000 AS cap),
ib AS (SELECT *,
  coalesce(ik, imin - 1) AS k_lo,
  least(imax, coalesce(ik, imin - 1) + cap) AS k_hi,
  (isw IS NOT NULL AND isw <= imax) AS mid_sweep FROM c),
iw AS (SELECT *,
  CASE WHEN mid_sweep THEN isw ELSE imin - 1 END AS s_lo,
  CASE WHEN mid_sweep THEN isw + cap ELSE imin - 1 + cap END AS s_hi,
  CASE WHEN mid_sweep THEN coalesce(iu, clock_ms) ELSE coalesce(iv, clock_ms) END AS w_lo,
  CASE WHEN mid_sweep THEN coalesce(iv, clock_ms) ELSE clock_ms END AS w_hi FROM ib)
SELECT 'db1.person' AS table_name, (SELECT count(*) FROM (SELECT p.* FROM person p, c
WHERE (c.pk IS NULL OR p.person_id > c.pk)
   OR (c.pu IS NOT NULL AND p.person_id <= c.pk
       AND p.date_modified > make_timestamp((c.pu) * 1000) AND p.date_modified <= TIMESTAMP '2025-01-01 00:00:00')
   OR p.person_id IN (SELECT n.person_id FROM person_name n, c WHERE c.pe1 IS NULL OR n.person_name_id > c.pe1)
   OR p.person_id IN (SELECT i.customer_id FROM invoice i, c WHERE c.pe2 IS NULL OR i.invoice_id > c.pe2))) AS n_rows
UNION ALL SELECT 'db1.person_name', (SELECT count(*) FROM (SELECT n.* FROM person_name n, c WHERE c.nk IS NULL OR n.person_name_id > c.nk))
UNION ALL SELECT 'db2.invoice', (SELECT count(*) FROM (SELECT i.* FROM invoice i, iw
WHERE (i.invoice_id > iw.k_lo AND i.invoice_id <= iw.k_hi)
   OR (i.invoice_id > iw.s_lo AND i.invoice_id <= iw.s_hi
       AND i.date_modified > make_timestamp((iw.w_lo) * 1000) AND i.date_modified <= make_timestamp((iw.w_hi) * 1000))))
