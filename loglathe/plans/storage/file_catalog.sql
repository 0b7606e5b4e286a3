SELECT DISTINCT file_id, revision, noticed_at, file_state, file_path, line_count
FROM file_notices
QUALIFY revision = max(revision) OVER (PARTITION BY file_id) AND file_state <> 'removed'
