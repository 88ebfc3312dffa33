-- Per landing file quality.
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END)) AS BIGINT) AS corrupt_lines,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, max(line_no) AS max_line_no
FROM booking_feed GROUP BY file_name
