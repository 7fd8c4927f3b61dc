SELECT 'person_name' AS child_table, 'person_id' AS fk_column, person_name_id AS child_key, person_id AS fk_value
FROM person_name WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM person)
UNION ALL SELECT 'invoice', 'customer_id', invoice_id, customer_id FROM invoice
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT person_id FROM person)
UNION ALL SELECT 'invoice', 'payer_id', invoice_id, payer_id FROM invoice
WHERE payer_id IS NOT NULL AND payer_id NOT IN (SELECT person_id FROM person)
