SELECT * EXCLUDE (row_id, ingested_at) FROM {stream_master_upsert}
