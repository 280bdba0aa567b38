SELECT * FROM @numbered_entries
QUALIFY row_number() OVER (PARTITION BY run_id, model_name, metric ORDER BY written_at DESC, entry_id DESC) = 1
