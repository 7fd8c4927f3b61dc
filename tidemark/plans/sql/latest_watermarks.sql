SELECT table_name, name, value FROM keylog
QUALIFY row_number() OVER (PARTITION BY table_name, name ORDER BY date_created DESC, run_id DESC, value DESC) = 1
