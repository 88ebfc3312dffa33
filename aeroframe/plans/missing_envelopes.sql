-- Runs of envelope numbers that never arrived readable.
WITH feed_obj AS (
    SELECT line_id, file_name, line_no, arrived_at, line,
           json_transform(CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END THEN line END, '{"timestamp":"VARCHAR","event":{"DataElement":{"travelrecord":{"recordLocator":"VARCHAR","envelopNumber":"VARCHAR","attributeType":"VARCHAR","creationDate":"VARCHAR","passengersList":[{"age":"VARCHAR","category":"VARCHAR","crid":"VARCHAR","passengerType":"VARCHAR","tattoo":"VARCHAR","uci":"VARCHAR","weight":"VARCHAR"}],"productsList":[{"aircraftType":"VARCHAR","bookingClass":"VARCHAR","bookingStatus":"VARCHAR","transportClass":"VARCHAR","type":"VARCHAR","flight":{"arrivalDate":"VARCHAR","departureDate":"VARCHAR","originAirport":"VARCHAR","destinationAirport":"VARCHAR","marketingAirline":"VARCHAR","operatingAirline":"VARCHAR"}}]}}}}') AS env
    FROM booking_feed WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END
),
raw AS (
    SELECT "timestamp" AS ts_text, event.DataElement.travelrecord AS tr, FALSE AS from_feed FROM booking_events
    UNION ALL
    SELECT env."timestamp", env.event.DataElement.travelrecord, TRUE FROM feed_obj
),
env AS (
    SELECT * FROM (
        SELECT tr.recordLocator AS locator, CASE WHEN regexp_full_match(tr.envelopNumber, '[+-]?\d{1,18}') THEN TRY_CAST(tr.envelopNumber AS BIGINT) END AS envelope,
               CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time, tr, from_feed
        FROM raw
    ) WHERE locator IS NOT NULL AND envelope IS NOT NULL
),
damaged AS (
    SELECT regexp_extract(line, '"recordLocator":"([^"\\]+)","envelopNumber":(?:"([0-9]{1,9})"|([0-9]{1,9})),', 1) AS locator,
           TRY_CAST(concat(regexp_extract(line, '"recordLocator":"([^"\\]+)","envelopNumber":(?:"([0-9]{1,9})"|([0-9]{1,9})),', 2),
                           regexp_extract(line, '"recordLocator":"([^"\\]+)","envelopNumber":(?:"([0-9]{1,9})"|([0-9]{1,9})),', 3)) AS BIGINT) AS envelope
    FROM booking_feed WHERE NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END)
),
named AS (SELECT locator, envelope FROM env UNION ALL SELECT locator, envelope FROM damaged WHERE locator <> '' AND envelope IS NOT NULL),
numbers AS (SELECT locator, unnest(range(1, max(envelope) + 1)) AS n FROM named GROUP BY locator),
missing AS (
    SELECT locator, n, n - row_number() OVER (PARTITION BY locator ORDER BY n) AS run
    FROM numbers WHERE NOT EXISTS (SELECT 1 FROM env WHERE env.locator = numbers.locator AND env.envelope = n)
),
runs AS (SELECT locator, min(n) AS first_missing, max(n) AS last_missing FROM missing GROUP BY locator, run),
created AS (
    SELECT locator, min(CASE WHEN regexp_full_match(tr.creationDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(tr.creationDate, '%Y-%m-%dT%H:%M:%SZ') END) AS since
    FROM env GROUP BY locator
)
SELECT locator AS record_locator, first_missing, last_missing,
       (SELECT count(*) FROM damaged WHERE damaged.locator = runs.locator AND damaged.envelope BETWEEN first_missing AND last_missing) AS damaged_lines,
       (SELECT min(event_time) FROM env WHERE env.locator = runs.locator AND env.envelope = last_missing + 1) AS next_event_time,
       coalesce(first_missing = 1 AND (SELECT since FROM created WHERE created.locator = runs.locator) < (SELECT min(event_time) FROM env), FALSE) AS predates_data
FROM runs
