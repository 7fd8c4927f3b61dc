WITH cur AS (
  SELECT table_name, name, value FROM keylog
  QUALIFY row_number() OVER (PARTITION BY table_name, name ORDER BY date_created DESC, run_id DESC, value DESC) = 1),
e AS (SELECT (SELECT value FROM cur WHERE table_name = 'db1.person' AND name = 'db1_person_name_person_name_id') AS e1,
             (SELECT value FROM cur WHERE table_name = 'db1.person' AND name = 'db2_invoice_invoice_id') AS e2)
SELECT 'person_names' AS relation_name, e1 AS edge_cursor, (SELECT max(person_name_id) FROM person_name) AS child_max_key,
  (SELECT count(*) FROM person_name WHERE e1 IS NULL OR person_name_id > e1) AS pending_child_rows,
  (SELECT count(*) FROM person p WHERE p.person_id IN (SELECT person_id FROM person_name WHERE e1 IS NULL OR person_name_id > e1)) AS pending_parents
FROM e
UNION ALL
SELECT 'person_invoices', e2, (SELECT max(invoice_id) FROM invoice),
  (SELECT count(*) FROM invoice WHERE e2 IS NULL OR invoice_id > e2),
  (SELECT count(*) FROM person p WHERE p.person_id IN (SELECT customer_id FROM invoice WHERE e2 IS NULL OR invoice_id > e2))
FROM e
