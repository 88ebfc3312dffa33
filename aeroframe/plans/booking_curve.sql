-- Confirmed passengers per destination at set days before departure.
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
times AS (
    SELECT locator, envelope, max(max(event_time)) OVER (PARTITION BY locator ORDER BY envelope) AS time
    FROM env GROUP BY locator, envelope
),
entries AS (SELECT locator, envelope, coalesce(len(tr.passengersList), 0) AS passengers, unnest(tr.productsList) AS p FROM env),
given AS (
    SELECT locator, p.flight.originAirport AS origin, p.flight.destinationAirport AS destination, p.flight.departureDate AS departure,
           p.flight.operatingAirline AS operating_airline, envelope, max(upper(trim(p.bookingStatus, ' ' || chr(9) || chr(10) || chr(13)))) AS status, max(passengers) AS passengers
    FROM entries WHERE p.flight IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS changed
    FROM given WINDOW w AS (PARTITION BY locator, origin, destination, departure, operating_airline ORDER BY envelope)
),
numbered AS (
    SELECT *, sum(changed) OVER (PARTITION BY locator, origin, destination, departure, operating_airline ORDER BY envelope) AS run FROM marked
),
periods AS (
    SELECT locator, origin, destination, departure, operating_airline, run, min(envelope) AS from_envelope, max(status) AS status, max(passengers) AS passengers
    FROM numbered GROUP BY ALL
),
history AS (
    SELECT locator AS record_locator, origin, destination, departure, operating_airline, from_envelope, status, CAST(passengers AS INTEGER) AS passengers,
           time AS valid_from, lead(time) OVER w AS valid_to, lead(run) OVER w IS NULL AS is_current
    FROM periods JOIN times USING (locator) WHERE times.envelope = from_envelope
    WINDOW w AS (PARTITION BY locator, origin, destination, departure, operating_airline ORDER BY run)
),
span AS (SELECT min(event_time) AS first, max(event_time) AS last FROM env),
held AS (
    SELECT destination, CASE WHEN regexp_full_match(departure, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(departure, '%Y-%m-%dT%H:%M:%SZ') END AS departs, valid_from, valid_to, passengers FROM history WHERE status = 'CONFIRMED'
),
complete AS (SELECT held.* FROM held, span WHERE departs <= last AND departs - INTERVAL 180 DAY >= first),
moments AS (SELECT unnest([180, 90, 60, 30, 14, 7, 3, 0]) AS days_before),
curve AS (
    SELECT destination, days_before,
           CAST(sum(CASE WHEN valid_from <= departs - to_days(days_before) AND (valid_to IS NULL OR departs - to_days(days_before) < valid_to) THEN passengers ELSE 0 END) AS BIGINT) AS passengers
    FROM complete, moments GROUP BY ALL
)
SELECT destination, days_before, passengers,
       passengers / nullif(max(CASE WHEN days_before = 0 THEN passengers END) OVER (PARTITION BY destination), 0) AS share_of_final
FROM curve
