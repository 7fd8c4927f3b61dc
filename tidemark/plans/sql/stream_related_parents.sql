SELECT i.customer_id AS person_id, min(i.date_created) AS first_marked_at FROM invoice i
WHERE i.customer_id IN (SELECT person_id FROM person) GROUP BY i.customer_id
