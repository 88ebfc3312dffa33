-- Per passenger id: records, envelopes, confirmed flights and departure span.
WITH ev AS (
    SELECT row_number() OVER () AS row_id, event.DataElement.travelrecord AS tr FROM booking_events
),
entries AS (SELECT row_id, tr.recordLocator AS locator, tr.productsList AS ps, unnest(tr.passengersList).uci AS uci FROM ev),
presence AS (
    SELECT uci, CAST(count(DISTINCT locator) AS BIGINT) AS records, CAST(count(DISTINCT row_id) AS BIGINT) AS envelopes
    FROM entries WHERE uci IS NOT NULL GROUP BY uci
),
flown AS (
    SELECT uci, q.flight.originAirport AS o, q.flight.destinationAirport AS d, q.flight.departureDate AS t,
           q.flight.operatingAirline AS a
    FROM (SELECT uci, unnest(ps) AS q FROM entries WHERE uci IS NOT NULL) WHERE q.bookingStatus = 'CONFIRMED'
),
trips AS (
    SELECT uci,
           CAST(count(DISTINCT CASE WHEN o IS NOT NULL AND d IS NOT NULL AND t IS NOT NULL AND a IS NOT NULL THEN (o, d, t, a) END) AS BIGINT) AS confirmed_flights,
           CAST(count(DISTINCT d) AS BIGINT) AS destinations,
           min(CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') END) AS first_departure, max(CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') END) AS last_departure
    FROM flown GROUP BY uci
)
SELECT p.uci, p.records, p.envelopes, coalesce(t.confirmed_flights, 0) AS confirmed_flights,
       coalesce(t.destinations, 0) AS destinations, t.first_departure, t.last_departure
FROM presence p LEFT JOIN trips t USING (uci)
