SELECT table_name, max(date_created) AS last_sync FROM keylog GROUP BY table_name
