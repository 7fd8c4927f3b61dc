SELECT p.* FROM person p, (SELECT max(person_id) - 20000 AS k, max(row_version) AS v FROM person) b
WHERE p.person_id <= b.k AND p.row_version > 3 AND p.row_version <= b.v
