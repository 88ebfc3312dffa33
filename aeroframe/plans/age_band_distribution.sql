-- Distinct passengers per destination and age band.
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
stats AS (
    SELECT count_if(passenger_age < 0 OR passenger_age > 120) > 0 AS repair,
           avg(CASE WHEN passenger_age >= 0 THEN passenger_age END) AS fill
    FROM flat
),
repaired AS (
    SELECT f.* REPLACE (CASE WHEN s.repair AND (f.passenger_age IS NULL OR f.passenger_age < 0)
                             THEN s.fill ELSE f.passenger_age END AS passenger_age)
    FROM flat f, stats s
),
kept AS (
    SELECT * FROM repaired
    WHERE "timestamp" BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2019-12-31 00:00:00'
      AND product_booking_status = 'CONFIRMED'
      AND starts_with(product_operating_airline, 'KL')
      AND product_origin_airport IN ('AMS', 'RTM', 'EIN')
),
enriched AS (
    SELECT k."timestamp", k.product_origin_airport, k.product_destination_airport, a.country,
           k.passenger_uci, k.passenger_age, k.passenger_type, k.product_departure_date,
           k.passenger_category,
           CASE WHEN month(k.product_departure_date) IN (12, 1, 2) THEN 'Winter'
             WHEN month(k.product_departure_date) IN (3, 4, 5) THEN 'Spring'
             WHEN month(k.product_departure_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
           dayname(k.product_departure_date) AS day_of_week
    FROM kept k LEFT JOIN airports a ON k.product_destination_airport = a.iata
)
SELECT product_destination_airport AS destination,
       CASE WHEN passenger_age IS NULL THEN 'unknown'
            WHEN floor(passenger_age) < 12 THEN '0-11'
            WHEN floor(passenger_age) < 18 THEN '12-17'
            WHEN floor(passenger_age) < 30 THEN '18-29'
            WHEN floor(passenger_age) < 45 THEN '30-44'
            WHEN floor(passenger_age) < 65 THEN '45-64'
            ELSE '65+' END AS age_band,
       CAST(count(DISTINCT passenger_uci) AS BIGINT) AS passengers
FROM enriched GROUP BY ALL
