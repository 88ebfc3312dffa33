-- The hundred passenger ids with most distinct confirmed flights.
WITH ev AS (
    SELECT "timestamp" AS ts_text, event.DataElement.travelrecord AS tr FROM booking_events
),
prod AS (
    SELECT ts_text, tr, unnest(tr.productsList) AS product FROM ev
),
prod_kept AS (
    SELECT * FROM prod WHERE product.bookingStatus = 'CONFIRMED'
),
pax AS (
    SELECT ts_text, tr, product, unnest(tr.passengersList) AS passenger FROM prod_kept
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
        product.type AS product_type,
        tr.recordLocator AS locator,
        product.flight.departureDate AS departure_text
    FROM pax
),
per_uci AS (
    SELECT passenger_uci AS uci,
           CAST(count(DISTINCT CASE WHEN product_origin_airport IS NOT NULL AND product_destination_airport IS NOT NULL
                                     AND departure_text IS NOT NULL AND product_operating_airline IS NOT NULL
                                THEN (product_origin_airport, product_destination_airport, departure_text, product_operating_airline) END) AS BIGINT) AS flights,
           CAST(count(DISTINCT locator) AS BIGINT) AS records
    FROM flat WHERE passenger_uci IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, uci ASC) AS INTEGER) AS rank, uci, flights, records
FROM per_uci ORDER BY flights DESC, uci ASC LIMIT 100
