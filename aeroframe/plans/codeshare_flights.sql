-- Code-share entries per carrier pair.
WITH products AS (
    SELECT "timestamp" AS ts_text, tr.recordLocator AS locator, unnest(tr.productsList) AS product
    FROM (SELECT "timestamp", event.DataElement.travelrecord AS tr FROM booking_events)
),
pairs AS (
    SELECT locator, upper(trim(product.flight.marketingAirline, ' ' || chr(9) || chr(10) || chr(13))) AS m, upper(trim(product.flight.operatingAirline, ' ' || chr(9) || chr(10) || chr(13))) AS o FROM products
)
SELECT m AS marketing_airline, o AS operating_airline, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(DISTINCT locator) AS BIGINT) AS records
FROM pairs WHERE m IS NOT NULL AND o IS NOT NULL AND m <> o GROUP BY ALL
