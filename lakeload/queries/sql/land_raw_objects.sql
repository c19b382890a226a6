SELECT object_key, upload_id, put_at, strlen(body) AS size_bytes, sha256(body) AS sha256, replaced
FROM current_uploads
