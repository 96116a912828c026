SELECT flow_id, 'missing_time' AS problem, stime, ltime, loaded_at FROM flow_records WHERE stime IS NULL OR ltime IS NULL
UNION ALL
SELECT flow_id, 'end_before_start', stime, ltime, loaded_at FROM flow_records WHERE ltime < stime
UNION ALL
SELECT flow_id, 'loaded_before_end', stime, ltime, loaded_at FROM flow_records WHERE loaded_at < to_timestamp(ltime)
