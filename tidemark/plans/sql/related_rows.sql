SELECT p.* FROM person p WHERE EXISTS (
  SELECT 1 FROM person_name n, (SELECT max(person_name_id) AS hi FROM person_name) b
  WHERE n.person_id = p.person_id AND n.person_name_id > b.hi - 60000 AND n.person_name_id <= b.hi)
