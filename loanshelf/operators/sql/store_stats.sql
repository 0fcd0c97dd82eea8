-- Stored records and the time of the last stored cycle, in whole seconds.
SELECT (SELECT make_timestamp(max(unix_seconds) * 1000000) FROM store_meta WHERE meta_key = 'updated') AS last_updated,
       (SELECT count(*) FROM stored_records) AS num_records
