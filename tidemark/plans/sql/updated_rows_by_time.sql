SELECT p.* FROM person p, (SELECT max(person_id) - 20000 AS k FROM person) b
WHERE p.person_id <= b.k AND p.date_modified > TIMESTAMP '2024-12-01 00:00:00' AND p.date_modified <= TIMESTAMP '2025-01-01 00:00:00'
