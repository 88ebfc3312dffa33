-- Confirmed seats that overlap in time with seats of the same passenger in other records.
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
entries AS (SELECT locator, envelope, tr.passengersList AS people, unnest(tr.productsList) AS p FROM env),
listed AS (
    SELECT locator, envelope, people, p.flight.originAirport AS origin, p.flight.destinationAirport AS destination, p.flight.departureDate AS departure,
           p.flight.operatingAirline AS operating_airline, upper(trim(p.bookingStatus, ' ' || chr(9) || chr(10) || chr(13))) AS status, CASE WHEN regexp_full_match(p.flight.arrivalDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(p.flight.arrivalDate, '%Y-%m-%dT%H:%M:%SZ') END AS arrives
    FROM entries WHERE p.flight IS NOT NULL
),
latest AS (
    SELECT *, max(status) OVER w AS final, max(arrives) OVER w AS last_arrival
    FROM (SELECT *, max(envelope) OVER (PARTITION BY locator, origin, destination, departure, operating_airline) AS top FROM listed)
    WHERE envelope = top WINDOW w AS (PARTITION BY locator, origin, destination, departure, operating_airline)
),
people AS (
    SELECT locator, origin, destination, departure, operating_airline, last_arrival, unnest(people).uci AS raw FROM latest WHERE final = 'CONFIRMED'
),
seats AS (
    SELECT DISTINCT upper(trim(raw, ' ' || chr(9) || chr(10) || chr(13))) AS uci, locator AS record_locator, origin, destination, departure, operating_airline,
           CASE WHEN regexp_full_match(departure, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(departure, '%Y-%m-%dT%H:%M:%SZ') END AS departs, last_arrival AS arrives FROM people
),
usable AS (SELECT * FROM seats WHERE uci <> '' AND uci <> '0000000000000000' AND departs < arrives)
SELECT a.uci, a.record_locator, a.origin, a.destination, a.departure, a.operating_airline, CAST(count(*) AS BIGINT) AS clashes
FROM usable a JOIN usable b ON a.uci = b.uci AND a.record_locator <> b.record_locator AND a.departs < b.arrives AND b.departs < a.arrives
GROUP BY ALL
