-- Destination codes matching no airport iata exactly.
WITH products AS (
    SELECT "timestamp" AS ts_text, tr.recordLocator AS locator, unnest(tr.productsList) AS product
    FROM (SELECT "timestamp", event.DataElement.travelrecord AS tr FROM booking_events)
)
SELECT product.flight.destinationAirport AS destination, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(DISTINCT locator) AS BIGINT) AS records
FROM products
WHERE product.flight.destinationAirport IS NOT NULL
  AND product.flight.destinationAirport NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)
GROUP BY 1
