-- Fewest hops from AMS over confirmed routes (breadth-first, bounded by the node count).
WITH RECURSIVE edges AS (
    SELECT p.flight.originAirport AS u, p.flight.destinationAirport AS v, count(*) AS w
    FROM (SELECT unnest(event.DataElement.travelrecord.productsList) AS p FROM booking_events)
    WHERE p.bookingStatus = 'CONFIRMED' AND p.flight.originAirport IS NOT NULL AND p.flight.destinationAirport IS NOT NULL
    GROUP BY ALL
),
nodes AS (SELECT u AS node FROM edges UNION SELECT v FROM edges),
links AS (SELECT DISTINCT u, v FROM edges),
bfs(airport, hops) AS (
    SELECT 'AMS', 0 WHERE EXISTS (SELECT 1 FROM nodes WHERE node = 'AMS')
    UNION
    SELECT l.v, b.hops + 1 FROM bfs b JOIN links l ON l.u = b.airport
    WHERE b.hops < (SELECT count(*) FROM nodes)
)
SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY airport
