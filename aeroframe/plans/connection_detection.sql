-- Connections per airport within bookings.
WITH rows_once AS (
    SELECT DISTINCT "timestamp", event FROM booking_events
),
lists AS (
    SELECT event.DataElement.travelrecord.recordLocator AS locator, event.DataElement.travelrecord.productsList AS ps
    FROM rows_once WHERE len(event.DataElement.travelrecord.productsList) >= 2
),
pairs AS (
    SELECT locator, ps[i].flight AS a, ps[i + 1].flight AS b
    FROM (SELECT locator, ps, unnest(range(1, len(ps))) AS i FROM lists)
),
gaps AS (
    SELECT locator, a.destinationAirport AS airport,
           (epoch_us(CASE WHEN regexp_full_match(b.departureDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(b.departureDate, '%Y-%m-%dT%H:%M:%SZ') END) - epoch_us(CASE WHEN regexp_full_match(a.arrivalDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(a.arrivalDate, '%Y-%m-%dT%H:%M:%SZ') END)) / 60000000.0 AS gap
    FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL AND a.destinationAirport = b.originAirport
)
SELECT airport, CAST(count(*) AS BIGINT) AS connections, CAST(count(DISTINCT locator) AS BIGINT) AS records,
       avg(gap) AS avg_gap_minutes
FROM gaps WHERE gap BETWEEN 30 AND 1440 GROUP BY airport
