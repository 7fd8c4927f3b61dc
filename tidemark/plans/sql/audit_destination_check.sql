WITH there AS (
    SELECT DISTINCT 'db1.person' AS table_name, person_id AS key_value FROM dw_person
    UNION ALL SELECT DISTINCT 'db1.person_name', person_name_id FROM person_name_landing
    UNION ALL SELECT DISTINCT 'db2.invoice', invoice_id FROM invoice_landing
),
audits AS (
    SELECT table_name, value AS key_value, count(*) AS n, max(date_created) AS last_audited FROM auditlog
    WHERE (table_name, col_name) IN (('db1.person', 'person_id'), ('db1.person_name', 'person_name_id'), ('db2.invoice', 'invoice_id'))
    GROUP BY ALL
)
SELECT table_name, key_value, 'not_delivered' AS problem, n AS n_audits, last_audited FROM audits ANTI JOIN there USING (table_name, key_value)
UNION ALL
SELECT table_name, key_value, 'not_audited', 0, NULL FROM there ANTI JOIN audits USING (table_name, key_value)
