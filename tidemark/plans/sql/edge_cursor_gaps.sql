WITH edges AS (
    SELECT relation_name, parent_table, target_table, replace(target_table, '.', '_') || '_' || pk AS name
    FROM relations JOIN table_defs ON table_name = target_table WHERE enabled
),
log AS (
    SELECT e.relation_name, e.parent_table, e.name, e.target_table, l.run_id, l.date_created, l.value,
        lag(l.value) OVER (PARTITION BY e.relation_name ORDER BY l.date_created, l.run_id) + l.max_record_pull AS gap_lo
    FROM (SELECT DISTINCT * FROM sync_log) l JOIN edges e ON l.table_name = e.parent_table AND l.name = e.name
),
keys AS (
    SELECT 'db1.person_name' AS child, person_name_id AS k FROM person_name UNION ALL SELECT 'db2.invoice', invoice_id FROM invoice
),
gaps AS (
    SELECT relation_name, parent_table, name, run_id, date_created AS committed_at, gap_lo, value AS gap_hi, count(*) AS skipped_rows
    FROM log JOIN keys ON child = target_table AND k > gap_lo AND k <= value
    GROUP BY ALL
)
SELECT relation_name, run_id, committed_at, gap_lo, gap_hi, skipped_rows FROM gaps
