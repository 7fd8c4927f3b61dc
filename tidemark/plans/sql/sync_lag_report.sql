WITH cur AS (
  SELECT table_name, name, value FROM keylog
  QUALIFY row_number() OVER (PARTITION BY table_name, name ORDER BY date_created DESC, run_id DESC, value DESC) = 1),
r AS (SELECT 'db1.person' AS table_name, (SELECT max(person_id) FROM person) AS max_key,
  (SELECT value FROM cur WHERE table_name = 'db1.person' AND name = 'person_id') AS key_cursor,
  (SELECT count(*) FROM person WHERE person_id > coalesce((SELECT value FROM cur WHERE table_name = 'db1.person' AND name = 'person_id'), -9223372036854775807)) AS pending_rows,
  (SELECT max(date_created) FROM keylog WHERE table_name = 'db1.person') AS last_sync UNION ALL SELECT 'db1.person_name' AS table_name, (SELECT max(person_name_id) FROM person_name) AS max_key,
  (SELECT value FROM cur WHERE table_name = 'db1.person_name' AND name = 'person_name_id') AS key_cursor,
  (SELECT count(*) FROM person_name WHERE person_name_id > coalesce((SELECT value FROM cur WHERE table_name = 'db1.person_name' AND name = 'person_name_id'), -9223372036854775807)) AS pending_rows,
  (SELECT max(date_created) FROM keylog WHERE table_name = 'db1.person_name') AS last_sync UNION ALL SELECT 'db2.invoice' AS table_name, (SELECT max(invoice_id) FROM invoice) AS max_key,
  (SELECT value FROM cur WHERE table_name = 'db2.invoice' AND name = 'invoice_id') AS key_cursor,
  (SELECT count(*) FROM invoice WHERE invoice_id > coalesce((SELECT value FROM cur WHERE table_name = 'db2.invoice' AND name = 'invoice_id'), -9223372036854775807)) AS pending_rows,
  (SELECT max(date_created) FROM keylog WHERE table_name = 'db2.invoice') AS last_sync)
SELECT table_name, max_key, key_cursor, pending_rows, last_sync,
  CAST(floor((epoch(TIMESTAMP '2025-01-01 00:00:00') - epoch(last_sync)) / 3600) AS BIGINT) AS hours_since_sync
FROM r
