SELECT p.* FROM person p, (SELECT max(person_id) AS hi FROM person) b
WHERE p.person_id > b.hi - 20000 AND p.person_id <= b.hi
