SELECT 'db1.person' AS table_name, day, sum(ins) AS n_inserted, sum(upd) AS n_updated, max(k) AS max_key_inserted FROM (
  SELECT CAST(date_created AS DATE) AS day, 1 AS ins, 0 AS upd, person_id AS k FROM person
  UNION ALL SELECT CAST(date_modified AS DATE), 0, 1, NULL FROM person WHERE date_modified IS NOT NULL) GROUP BY day
UNION ALL
SELECT 'db2.invoice' AS table_name, day, sum(ins) AS n_inserted, sum(upd) AS n_updated, max(k) AS max_key_inserted FROM (
  SELECT CAST(date_created AS DATE) AS day, 1 AS ins, 0 AS upd, invoice_id AS k FROM invoice
  UNION ALL SELECT CAST(date_modified AS DATE), 0, 1, NULL FROM invoice WHERE date_modified IS NOT NULL) GROUP BY day
