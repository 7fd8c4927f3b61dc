SELECT 'db1.person' AS table_name, 'null_update' AS "check", count(*) FILTER (WHERE date_modified IS NULL) AS n_rows FROM person
UNION ALL SELECT 'db1.person', 'future_update', count(*) FILTER (WHERE date_modified > TIMESTAMP '2025-01-01 00:00:00') FROM person
UNION ALL SELECT 'db1.person', 'update_before_create', count(*) FILTER (WHERE date_modified < date_created) FROM person
UNION ALL SELECT 'db2.invoice', 'null_update', count(*) FILTER (WHERE date_modified IS NULL) FROM invoice
UNION ALL SELECT 'db2.invoice', 'future_update', count(*) FILTER (WHERE date_modified > TIMESTAMP '2025-01-01 00:00:00') FROM invoice
UNION ALL SELECT 'db2.invoice', 'update_before_create', count(*) FILTER (WHERE date_modified < date_created) FROM invoice
UNION ALL SELECT 'db2.invoice', 'null_fk', count(*) FILTER (WHERE customer_id IS NULL) FROM invoice
UNION ALL SELECT 'db2.invoice', 'orphan_fk', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT person_id FROM person)) FROM invoice
UNION ALL SELECT 'db1.person_name', 'null_fk', count(*) FILTER (WHERE person_id IS NULL) FROM person_name
UNION ALL SELECT 'db1.person_name', 'orphan_fk', count(*) FILTER (WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM person)) FROM person_name
