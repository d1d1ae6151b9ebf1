SELECT * FROM logged_calls JOIN callers USING (raw_metadata)
