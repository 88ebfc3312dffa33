-- Envelopes and late lines per event hour.
WITH feed_obj AS (
    SELECT line_id, file_name, line_no, arrived_at, line,
           json_transform(CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END THEN line END, '{"timestamp":"VARCHAR","event":{"DataElement":{"travelrecord":{"recordLocator":"VARCHAR","envelopNumber":"VARCHAR","attributeType":"VARCHAR","creationDate":"VARCHAR","passengersList":[{"age":"VARCHAR","category":"VARCHAR","crid":"VARCHAR","passengerType":"VARCHAR","tattoo":"VARCHAR","uci":"VARCHAR","weight":"VARCHAR"}],"productsList":[{"aircraftType":"VARCHAR","bookingClass":"VARCHAR","bookingStatus":"VARCHAR","transportClass":"VARCHAR","type":"VARCHAR","flight":{"arrivalDate":"VARCHAR","departureDate":"VARCHAR","originAirport":"VARCHAR","destinationAirport":"VARCHAR","marketingAirline":"VARCHAR","operatingAirline":"VARCHAR"}}]}}}}') AS env
    FROM booking_feed WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END
),
timed AS (
    SELECT arrived_at AT TIME ZONE 'UTC' AS arrived, CASE WHEN regexp_full_match(env."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(env."timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') END AS et FROM feed_obj
),
flagged AS (
    SELECT date_trunc('hour', et) AS window_start, epoch_us(arrived) - epoch_us(et) > 7200000000 AS late
    FROM timed WHERE et IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(count_if(NOT late) AS BIGINT) AS envelopes, CAST(count_if(late) AS BIGINT) AS late_lines
FROM flagged GROUP BY window_start
