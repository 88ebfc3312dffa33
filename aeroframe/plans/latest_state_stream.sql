-- Per-record current state over landed and feed envelopes.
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
per_env AS (
    SELECT locator, envelope,
           max(coalesce(len(tr.passengersList), 0)) AS passengers,
           max(coalesce(len(tr.productsList), 0)) AS flights,
           max(coalesce(len(list_filter(tr.productsList, lambda x: upper(trim(x.bookingStatus, ' ' || chr(9) || chr(10) || chr(13))) = 'CONFIRMED')), 0)) AS confirmed_flights,
           min(event_time) AS t0, max(event_time) AS t1,
           bool_or(from_feed) AS any_feed, bool_or(NOT from_feed) AS any_landed
    FROM env GROUP BY locator, envelope
)
SELECT locator AS record_locator, max(envelope) AS latest_envelope, CAST(count(*) AS BIGINT) AS envelopes,
       min(t0) AS first_event_time, max(t1) AS last_event_time,
       CAST(arg_max(passengers, envelope) AS INTEGER) AS passengers,
       CAST(arg_max(flights, envelope) AS INTEGER) AS flights,
       CAST(arg_max(confirmed_flights, envelope) AS INTEGER) AS confirmed_flights,
       max(CASE WHEN any_feed THEN envelope END) IS NOT NULL
         AND (max(CASE WHEN any_landed THEN envelope END) IS NULL
              OR max(CASE WHEN any_feed THEN envelope END) > max(CASE WHEN any_landed THEN envelope END)) AS updated_by_feed
FROM per_env GROUP BY locator
