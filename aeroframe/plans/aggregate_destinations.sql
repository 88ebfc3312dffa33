-- Report over all flat rows: no repair, no filters.
WITH ev AS (
    SELECT "timestamp" AS ts_text, event.DataElement.travelrecord AS tr FROM booking_events
),
prod AS (
    SELECT ts_text, tr, unnest(tr.productsList) AS product FROM ev
),
pax AS (
    SELECT ts_text, tr, product, unnest(tr.passengersList) AS passenger FROM prod
),
flat AS (
    SELECT 
        CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%gZ') END AS "timestamp",
        tr.attributeType AS attributeType,
        CASE WHEN regexp_full_match(tr.creationDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(tr.creationDate, '%Y-%m-%dT%H:%M:%SZ') END AS creationDate,
        tr.envelopNumber AS envelopNumber,
        CASE WHEN regexp_full_match(trim(passenger.age, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(passenger.age, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS passenger_age,
        passenger.category AS passenger_category,
        passenger.crid AS passenger_crid,
        passenger.passengerType AS passenger_type,
        passenger.tattoo AS passenger_tattoo,
        passenger.uci AS passenger_uci,
        passenger.weight AS passenger_weight,
        product.aircraftType AS product_aircraft_type,
        product.bookingClass AS product_booking_class,
        product.bookingStatus AS product_booking_status,
        CASE WHEN regexp_full_match(product.flight.arrivalDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(product.flight.arrivalDate, '%Y-%m-%dT%H:%M:%SZ') END AS product_arrival_date,
        CASE WHEN regexp_full_match(product.flight.departureDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(product.flight.departureDate, '%Y-%m-%dT%H:%M:%SZ') END AS product_departure_date,
        product.flight.originAirport AS product_origin_airport,
        product.flight.destinationAirport AS product_destination_airport,
        product.flight.marketingAirline AS product_marketing_airline,
        product.flight.operatingAirline AS product_operating_airline,
        product.transportClass AS product_transport_class,
        product.type AS product_type
    FROM pax
),
enriched AS (
    SELECT f.*, a.country, CASE WHEN month(f.product_departure_date) IN (12, 1, 2) THEN 'Winter'
             WHEN month(f.product_departure_date) IN (3, 4, 5) THEN 'Spring'
             WHEN month(f.product_departure_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
           dayname(f.product_departure_date) AS day_of_week
    FROM flat f LEFT JOIN airports a ON f.product_destination_airport = a.iata
)
SELECT product_destination_airport, country, season, day_of_week,
       CAST(count(DISTINCT passenger_uci) AS BIGINT) AS passenger_count,
       avg(passenger_age) AS avg_age
FROM enriched
GROUP BY ALL
