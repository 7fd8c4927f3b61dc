SELECT p.* FROM person p, (SELECT min(person_id) - 1 AS s FROM person) b
WHERE p.person_id > b.s AND p.person_id <= b.s + 20000
  AND p.date_modified > TIMESTAMP '2024-06-01 00:00:00' AND p.date_modified <= TIMESTAMP '2025-01-01 00:00:00'
