-- Activity sessions per record from the feed.
WITH feed_obj AS (
    SELECT line_id, file_name, line_no, arrived_at, line,
           json_transform(CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END THEN line END, '{"timestamp":"VARCHAR","event":{"DataElement":{"travelrecord":{"recordLocator":"VARCHAR","envelopNumber":"VARCHAR","attributeType":"VARCHAR","creationDate":"VARCHAR","passengersList":[{"age":"VARCHAR","category":"VARCHAR","crid":"VARCHAR","passengerType":"VARCHAR","tattoo":"VARCHAR","uci":"VARCHAR","weight":"VARCHAR"}],"productsList":[{"aircraftType":"VARCHAR","bookingClass":"VARCHAR","bookingStatus":"VARCHAR","transportClass":"VARCHAR","type":"VARCHAR","flight":{"arrivalDate":"VARCHAR","departureDate":"VARCHAR","originAirport":"VARCHAR","destinationAirport":"VARCHAR","marketingAirline":"VARCHAR","operatingAirline":"VARCHAR"}}]}}}}') AS env
    FROM booking_feed WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END
),
times AS (
    SELECT env.event.DataElement.travelrecord.recordLocator AS locator, CASE WHEN regexp_full_match(env."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(env."timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') END AS et FROM feed_obj
),
flagged AS (
    SELECT locator, et,
           CASE WHEN lag(et) OVER (PARTITION BY locator ORDER BY et) IS NULL
                  OR epoch_us(et) - epoch_us(lag(et) OVER (PARTITION BY locator ORDER BY et)) > 1800000000
                THEN 1 ELSE 0 END AS new_session
    FROM times WHERE locator IS NOT NULL AND et IS NOT NULL
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY locator ORDER BY et ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM flagged
)
SELECT locator AS record_locator, min(et) AS session_start, max(et) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS envelopes
FROM numbered GROUP BY locator, s
