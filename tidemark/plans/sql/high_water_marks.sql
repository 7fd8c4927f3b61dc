SELECT max(person_id) AS max_key, max(row_version) AS max_version FROM person
