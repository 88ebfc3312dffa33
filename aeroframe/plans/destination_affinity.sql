-- Pairs of destinations that the same passengers visit.
WITH trips AS (
    SELECT tr.passengersList AS people, unnest(tr.productsList) AS q, nullif(upper(trim(tr.productsList[1].flight.originAirport, ' ' || chr(9) || chr(10) || chr(13))), '') AS home
    FROM (SELECT event.DataElement.travelrecord AS tr FROM booking_events)
),
flown AS (SELECT home, nullif(upper(trim(q.flight.destinationAirport, ' ' || chr(9) || chr(10) || chr(13))), '') AS destination, unnest(people) AS p FROM trips WHERE nullif(upper(trim(q.bookingStatus, ' ' || chr(9) || chr(10) || chr(13))), '') = 'CONFIRMED'),
visits AS (
    SELECT DISTINCT nullif(nullif(upper(trim(p.uci, ' ' || chr(9) || chr(10) || chr(13))), ''), '0000000000000000') AS uci, destination FROM flown
    WHERE destination IS NOT NULL AND destination IS DISTINCT FROM home AND nullif(nullif(upper(trim(p.uci, ' ' || chr(9) || chr(10) || chr(13))), ''), '0000000000000000') IS NOT NULL
),
single AS (SELECT destination, count(*) AS n FROM visits GROUP BY destination),
pairs AS (
    SELECT a.destination AS destination_a, b.destination AS destination_b, count(*) AS passengers
    FROM visits a JOIN visits b ON a.uci = b.uci AND a.destination < b.destination GROUP BY ALL
)
SELECT destination_a, destination_b, passengers, a.n AS passengers_a, b.n AS passengers_b,
       passengers * (SELECT count(DISTINCT uci) FROM visits) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.destination = destination_a JOIN single b ON b.destination = destination_b
