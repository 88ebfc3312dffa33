-- Landing lines that are not JSON objects.
SELECT * FROM booking_feed WHERE NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END)
