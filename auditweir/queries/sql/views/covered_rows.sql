SELECT * FROM stored_keys JOIN live_grants USING (msg_key) JOIN event_store USING (row_id)
