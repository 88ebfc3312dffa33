-- Travellers of every flight that its record's latest mention confirms.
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
entries AS (SELECT locator, envelope, unnest(tr.productsList) AS p FROM env),
fl AS (
    SELECT locator, envelope, p.flight.originAirport AS origin, p.flight.destinationAirport AS destination, p.flight.departureDate AS departure,
           p.flight.operatingAirline AS operating_airline, upper(trim(p.bookingStatus, ' ' || chr(9) || chr(10) || chr(13))) AS status
    FROM entries WHERE p.flight IS NOT NULL
),
flights AS (
    SELECT locator, origin, destination, departure, operating_airline
    FROM (SELECT *, max(envelope) OVER (PARTITION BY locator, origin, destination, departure, operating_airline) AS top FROM fl)
    WHERE envelope = top GROUP BY ALL HAVING max(status) = 'CONFIRMED'
),
listed AS (SELECT locator, envelope, max(envelope) OVER (PARTITION BY locator) AS top, tr.passengersList AS people FROM env WHERE len(tr.passengersList) > 0),
people AS (SELECT locator, unnest(people) AS q FROM listed WHERE envelope = top),
travellers AS (
    SELECT locator, q.tattoo AS tattoo, nullif(nullif(upper(trim(q.uci, ' ' || chr(9) || chr(10) || chr(13))), ''), '0000000000000000') AS uci, max(upper(trim(q.passengerType, ' ' || chr(9) || chr(10) || chr(13)))) AS passenger_type,
           max(CASE WHEN age BETWEEN 0 AND 120 THEN age END) AS age
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(q.age, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(q.age, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS age FROM people)
    GROUP BY 1, 2, 3
)
SELECT origin, destination, departure, operating_airline, locator AS record_locator, tattoo, uci, passenger_type, age FROM flights JOIN travellers USING (locator)
