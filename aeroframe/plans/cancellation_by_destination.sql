-- Share of confirmed flights later cancelled, per destination.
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
ff AS (
    SELECT locator, origin, destination, departure, operating_airline,
           min(CASE WHEN status = 'CONFIRMED' THEN envelope END) AS first_confirmed,
           max(CASE WHEN status = 'CONFIRMED' THEN envelope END) AS last_confirmed,
           max(CASE WHEN status = 'CANCELLED' THEN envelope END) AS last_cancelled,
           min(CASE WHEN status IN ('WAITINGLIST', 'ONREQUEST') THEN envelope END) AS first_pending
    FROM fl GROUP BY ALL
)
SELECT destination, CAST(count(*) AS BIGINT) AS confirmed_flights,
       CAST(count_if(coalesce(last_cancelled > first_confirmed, FALSE)) AS BIGINT) AS cancelled_later,
       CAST(count_if(coalesce(last_cancelled > first_confirmed, FALSE)) AS DOUBLE) / count(*) AS cancel_rate
FROM ff WHERE first_confirmed IS NOT NULL GROUP BY destination
