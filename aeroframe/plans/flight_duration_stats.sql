-- Scheduled block minutes per route.
WITH products AS (
    SELECT "timestamp" AS ts_text, tr.recordLocator AS locator, unnest(tr.productsList) AS product
    FROM (SELECT "timestamp", event.DataElement.travelrecord AS tr FROM booking_events)
),
timed AS (
    SELECT product.flight.originAirport AS origin, product.flight.destinationAirport AS destination,
           (epoch_us(CASE WHEN regexp_full_match(product.flight.arrivalDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(product.flight.arrivalDate, '%Y-%m-%dT%H:%M:%SZ') END) - epoch_us(CASE WHEN regexp_full_match(product.flight.departureDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(product.flight.departureDate, '%Y-%m-%dT%H:%M:%SZ') END)) / 60000000.0 AS minutes
    FROM products WHERE product.flight IS NOT NULL
)
SELECT origin, destination, CAST(count(*) AS BIGINT) AS entries, avg(minutes) AS avg_minutes, min(minutes) AS min_minutes,
       max(minutes) AS max_minutes, CAST(count_if(minutes < 0) AS BIGINT) AS negative_durations
FROM timed WHERE minutes IS NOT NULL GROUP BY ALL
