-- Missing and unparseable values per time field.
WITH ev AS (
    SELECT "timestamp" AS ts_text, event.DataElement.travelrecord AS tr FROM booking_events
),
products AS (SELECT unnest(tr.productsList) AS product FROM ev),
fields AS (
    SELECT 'timestamp' AS field, ts_text AS v, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%gZ') END AS t FROM ev
    UNION ALL SELECT 'creationDate', tr.creationDate, CASE WHEN regexp_full_match(tr.creationDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(tr.creationDate, '%Y-%m-%dT%H:%M:%SZ') END FROM ev
    UNION ALL SELECT 'departureDate', product.flight.departureDate, CASE WHEN regexp_full_match(product.flight.departureDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(product.flight.departureDate, '%Y-%m-%dT%H:%M:%SZ') END FROM products
    UNION ALL SELECT 'arrivalDate', product.flight.arrivalDate, CASE WHEN regexp_full_match(product.flight.arrivalDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(product.flight.arrivalDate, '%Y-%m-%dT%H:%M:%SZ') END FROM products
)
SELECT field, CAST(count(*) AS BIGINT) AS "values", CAST(count_if(v IS NULL) AS BIGINT) AS nulls,
       CAST(count_if(v IS NOT NULL AND t IS NULL) AS BIGINT) AS unparseable
FROM fields GROUP BY field
