-- Daily envelope, record and flight volumes with a trailing 7-day envelope total.
WITH ev AS (
    SELECT CAST(CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') END AS DATE) AS day, event.DataElement.travelrecord AS tr FROM booking_events
),
daily AS (
    SELECT day, CAST(count(*) AS BIGINT) AS envelopes, CAST(count(DISTINCT tr.recordLocator) AS BIGINT) AS records,
           CAST(sum(coalesce(len(tr.productsList), 0)) AS BIGINT) AS flights,
           CAST(sum(coalesce(len(list_filter(tr.productsList, lambda x: x.bookingStatus = 'CONFIRMED')), 0)) AS BIGINT) AS confirmed_flights
    FROM ev GROUP BY day
)
SELECT d.day, d.envelopes, d.records, d.flights, d.confirmed_flights,
       CASE WHEN d.day IS NOT NULL THEN (SELECT CAST(sum(e.envelopes) AS BIGINT) FROM daily e WHERE e.day BETWEEN d.day - 6 AND d.day) END AS envelopes_7d
FROM daily d
