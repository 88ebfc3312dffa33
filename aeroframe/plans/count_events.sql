-- Lines, corrupt lines, envelopes and flat rows of the feed.
WITH feed_obj AS (
    SELECT line_id, file_name, line_no, arrived_at, line,
           json_transform(CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END THEN line END, '{"timestamp":"VARCHAR","event":{"DataElement":{"travelrecord":{"recordLocator":"VARCHAR","envelopNumber":"VARCHAR","attributeType":"VARCHAR","creationDate":"VARCHAR","passengersList":[{"age":"VARCHAR","category":"VARCHAR","crid":"VARCHAR","passengerType":"VARCHAR","tattoo":"VARCHAR","uci":"VARCHAR","weight":"VARCHAR"}],"productsList":[{"aircraftType":"VARCHAR","bookingClass":"VARCHAR","bookingStatus":"VARCHAR","transportClass":"VARCHAR","type":"VARCHAR","flight":{"arrivalDate":"VARCHAR","departureDate":"VARCHAR","originAirport":"VARCHAR","destinationAirport":"VARCHAR","marketingAirline":"VARCHAR","operatingAirline":"VARCHAR"}}]}}}}') AS env
    FROM booking_feed WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END
),
fan AS (
    SELECT coalesce(len(env.event.DataElement.travelrecord.passengersList), 0)
         * coalesce(len(env.event.DataElement.travelrecord.productsList), 0) AS n
    FROM feed_obj
)
SELECT CAST((SELECT count(*) FROM booking_feed) AS BIGINT) AS records,
       CAST((SELECT count(*) FROM booking_feed) - (SELECT count(*) FROM feed_obj) AS BIGINT) AS corrupt_records,
       CAST((SELECT count(*) FROM feed_obj) AS BIGINT) AS envelopes,
       CAST(coalesce((SELECT sum(n) FROM fan), 0) AS BIGINT) AS flat_rows
