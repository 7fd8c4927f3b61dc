WITH s AS (SELECT column_name FROM (DESCRIBE person)),
d AS (SELECT column_name FROM (DESCRIBE dw_person)),
k AS (SELECT DISTINCT column_name FROM source_columns WHERE table_name = 'db1.person'),
a AS (SELECT column_name FROM s UNION SELECT column_name FROM d UNION SELECT column_name FROM k),
f AS (SELECT a.column_name, s.column_name IS NOT NULL AS in_source, d.column_name IS NOT NULL AS in_destination,
        k.column_name IS NOT NULL AS in_catalog
      FROM a LEFT JOIN s USING (column_name) LEFT JOIN d USING (column_name) LEFT JOIN k USING (column_name))
SELECT column_name, in_source, in_destination, in_catalog,
  CASE WHEN in_source AND NOT in_destination THEN 'missing_in_destination'
       WHEN in_source AND NOT in_catalog THEN 'not_in_catalog'
       WHEN in_destination AND NOT in_source AND NOT in_catalog THEN 'destination_only'
       WHEN in_catalog AND NOT in_source THEN 'not_in_source' END AS problem
FROM f
