-- One current state per booking record.
WITH env AS (
    SELECT * FROM (
        SELECT tr.recordLocator AS locator, CASE WHEN regexp_full_match(tr.envelopNumber, '[+-]?\d{1,18}') THEN TRY_CAST(tr.envelopNumber AS BIGINT) END AS envelope,
               CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time, tr
        FROM (SELECT "timestamp" AS ts_text, event.DataElement.travelrecord AS tr FROM booking_events)
    ) WHERE locator IS NOT NULL AND envelope IS NOT NULL
),
per_env AS (
    SELECT locator, envelope,
           max(coalesce(len(tr.passengersList), 0)) AS passengers,
           max(coalesce(len(tr.productsList), 0)) AS flights,
           max(coalesce(len(list_filter(tr.productsList, lambda x: upper(trim(x.bookingStatus, ' ' || chr(9) || chr(10) || chr(13))) = 'CONFIRMED')), 0)) AS confirmed_flights,
           min(event_time) AS t0, max(event_time) AS t1
    FROM env GROUP BY locator, envelope
)
SELECT locator AS record_locator, max(envelope) AS latest_envelope, CAST(count(*) AS BIGINT) AS envelopes,
       min(t0) AS first_event_time, max(t1) AS last_event_time,
       CAST(arg_max(passengers, envelope) AS INTEGER) AS passengers,
       CAST(arg_max(flights, envelope) AS INTEGER) AS flights,
       CAST(arg_max(confirmed_flights, envelope) AS INTEGER) AS confirmed_flights
FROM per_env GROUP BY locator
