-- Envelope times parsed.
SELECT "timestamp" AS timestamp_text, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') END AS "timestamp" FROM booking_events
