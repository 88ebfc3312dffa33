-- Records with ten or more passengers in some envelope.
WITH ev AS (
    SELECT event.DataElement.travelrecord AS tr FROM booking_events WHERE event.DataElement.travelrecord.recordLocator IS NOT NULL
),
sizes AS (SELECT tr.recordLocator AS locator, CAST(max(coalesce(len(tr.passengersList), 0)) AS INTEGER) AS max_passengers FROM ev GROUP BY 1),
big AS (SELECT * FROM sizes WHERE max_passengers >= 10),
pax AS (SELECT tr.recordLocator AS locator, unnest(tr.passengersList) AS p FROM ev WHERE tr.recordLocator IN (SELECT locator FROM big)),
fl AS (SELECT tr.recordLocator AS locator, unnest(tr.productsList) AS q FROM ev WHERE tr.recordLocator IN (SELECT locator FROM big))
SELECT b.locator AS record_locator, b.max_passengers,
       CAST((SELECT count(DISTINCT p.uci) FROM pax WHERE pax.locator = b.locator) AS BIGINT) AS distinct_uci,
       (SELECT min(CASE WHEN regexp_full_match(q.flight.departureDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(q.flight.departureDate, '%Y-%m-%dT%H:%M:%SZ') END) FROM fl WHERE fl.locator = b.locator) AS first_departure,
       CAST((SELECT count(DISTINCT q.flight.destinationAirport) FROM fl WHERE fl.locator = b.locator) AS BIGINT) AS destinations
FROM big b
