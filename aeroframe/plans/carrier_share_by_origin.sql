-- Operating carrier share of confirmed entries per origin.
WITH products AS (
    SELECT "timestamp" AS ts_text, tr.recordLocator AS locator, unnest(tr.productsList) AS product
    FROM (SELECT "timestamp", event.DataElement.travelrecord AS tr FROM booking_events)
),
counted AS (
    SELECT product.flight.originAirport AS origin, product.flight.operatingAirline AS operating_airline, count(*) AS flights
    FROM products WHERE product.bookingStatus = 'CONFIRMED' AND product.flight IS NOT NULL GROUP BY ALL
)
SELECT origin, operating_airline, CAST(flights AS BIGINT) AS flights,
       flights / sum(flights) OVER (PARTITION BY origin) AS share
FROM counted
