-- Per arrival day, how late feed lines land.
WITH feed_obj AS (
    SELECT line_id, file_name, line_no, arrived_at, line,
           json_transform(CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END THEN line END, '{"timestamp":"VARCHAR","event":{"DataElement":{"travelrecord":{"recordLocator":"VARCHAR","envelopNumber":"VARCHAR","attributeType":"VARCHAR","creationDate":"VARCHAR","passengersList":[{"age":"VARCHAR","category":"VARCHAR","crid":"VARCHAR","passengerType":"VARCHAR","tattoo":"VARCHAR","uci":"VARCHAR","weight":"VARCHAR"}],"productsList":[{"aircraftType":"VARCHAR","bookingClass":"VARCHAR","bookingStatus":"VARCHAR","transportClass":"VARCHAR","type":"VARCHAR","flight":{"arrivalDate":"VARCHAR","departureDate":"VARCHAR","originAirport":"VARCHAR","destinationAirport":"VARCHAR","marketingAirline":"VARCHAR","operatingAirline":"VARCHAR"}}]}}}}') AS env
    FROM booking_feed WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END
),
timed AS (
    SELECT line_id, CASE WHEN regexp_full_match(env."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(env."timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time FROM feed_obj
),
lines AS (
    SELECT CAST(f.arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day,
           epoch_us(f.arrived_at AT TIME ZONE 'UTC') - epoch_us(t.event_time) AS delay_us
    FROM booking_feed f LEFT JOIN timed t USING (line_id)
)
SELECT arrival_day, CAST(count(*) AS BIGINT) AS lines, CAST(count(delay_us) AS BIGINT) AS timed_lines,
       CAST(count_if(coalesce(delay_us > 3600000000, FALSE)) AS BIGINT) AS late_lines,
       CAST(max(floor(delay_us / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM lines GROUP BY 1
