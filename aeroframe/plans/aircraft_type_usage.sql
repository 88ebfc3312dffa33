-- Aircraft types per route.
WITH products AS (
    SELECT "timestamp" AS ts_text, tr.recordLocator AS locator, unnest(tr.productsList) AS product
    FROM (SELECT "timestamp", event.DataElement.travelrecord AS tr FROM booking_events)
)
SELECT product.flight.originAirport AS origin, product.flight.destinationAirport AS destination,
       product.aircraftType AS aircraft_type, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT locator) AS BIGINT) AS records
FROM products WHERE product.flight IS NOT NULL GROUP BY ALL
