SELECT run_id, artifact_name, artifact_id, written_at, payload FROM artifacts
QUALIFY row_number() OVER (PARTITION BY run_id, artifact_name ORDER BY written_at DESC, artifact_id DESC) = 1
