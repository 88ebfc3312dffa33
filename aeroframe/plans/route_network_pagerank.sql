-- PageRank by 300 linear rounds of x = 0.15/N + 0.85 M x, normalised (equal to rank with dangling mass spread evenly).
WITH RECURSIVE edges AS (
    SELECT p.flight.originAirport AS u, p.flight.destinationAirport AS v, count(*) AS w
    FROM (SELECT unnest(event.DataElement.travelrecord.productsList) AS p FROM booking_events)
    WHERE p.bookingStatus = 'CONFIRMED' AND p.flight.originAirport IS NOT NULL AND p.flight.destinationAirport IS NOT NULL
    GROUP BY ALL
),
nodes AS (SELECT u AS node FROM edges UNION SELECT v FROM edges),
n AS (SELECT count(*) AS n FROM nodes),
outw AS (SELECT u, sum(w) AS ow FROM edges GROUP BY u),
moves AS (SELECT e.u, e.v, e.w / o.ow AS p FROM edges e JOIN outw o USING (u)),
x(it, node, x) AS (
    SELECT 0, node, 1.0 / (SELECT n FROM n) FROM nodes
    UNION ALL
    SELECT cur.it + 1, nd.node, 0.15 / (SELECT n FROM n) + 0.85 * coalesce(flow.f, 0)
    FROM (SELECT DISTINCT it FROM x) cur
    CROSS JOIN nodes nd
    LEFT JOIN (SELECT m.v, sum(x.x * m.p) AS f FROM x JOIN moves m ON m.u = x.node GROUP BY m.v) flow ON flow.v = nd.node
    WHERE cur.it < 300
),
last AS (SELECT node, x FROM x WHERE it = 300)
SELECT node AS airport, x / (SELECT sum(x) FROM last) AS pagerank FROM last
