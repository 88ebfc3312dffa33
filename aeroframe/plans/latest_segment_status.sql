-- Latest status of every flight of every record.
WITH env AS (
    SELECT * FROM (
        SELECT tr.recordLocator AS locator, CASE WHEN regexp_full_match(tr.envelopNumber, '[+-]?\d{1,18}') THEN TRY_CAST(tr.envelopNumber AS BIGINT) END AS envelope,
               CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time, tr
        FROM (SELECT "timestamp" AS ts_text, event.DataElement.travelrecord AS tr FROM booking_events)
    ) WHERE locator IS NOT NULL AND envelope IS NOT NULL
),
entries AS (
    SELECT locator, envelope, unnest(tr.productsList) AS p FROM env
),
fl AS (
    SELECT locator, p.flight.originAirport AS origin, p.flight.destinationAirport AS destination,
           p.flight.departureDate AS departure, p.flight.operatingAirline AS operating_airline,
           envelope, upper(trim(p.bookingStatus, ' ' || chr(9) || chr(10) || chr(13))) AS status
    FROM entries WHERE p.flight IS NOT NULL
),
fe AS (
    SELECT locator, origin, destination, departure, operating_airline, envelope, max(status) AS status
    FROM fl GROUP BY ALL
)
SELECT locator AS record_locator, origin, destination, departure, operating_airline,
       envelope AS latest_envelope, status AS latest_status
FROM (
    SELECT *, row_number() OVER (PARTITION BY locator, origin, destination, departure, operating_airline ORDER BY envelope DESC) AS rn
    FROM fe
) WHERE rn = 1
