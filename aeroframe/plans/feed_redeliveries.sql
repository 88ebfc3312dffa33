-- Feed lines repeating a landed or earlier envelope.
WITH feed_obj AS (
    SELECT line_id, file_name, line_no, arrived_at, line,
           json_transform(CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END THEN line END, '{"timestamp":"VARCHAR","event":{"DataElement":{"travelrecord":{"recordLocator":"VARCHAR","envelopNumber":"VARCHAR","attributeType":"VARCHAR","creationDate":"VARCHAR","passengersList":[{"age":"VARCHAR","category":"VARCHAR","crid":"VARCHAR","passengerType":"VARCHAR","tattoo":"VARCHAR","uci":"VARCHAR","weight":"VARCHAR"}],"productsList":[{"aircraftType":"VARCHAR","bookingClass":"VARCHAR","bookingStatus":"VARCHAR","transportClass":"VARCHAR","type":"VARCHAR","flight":{"arrivalDate":"VARCHAR","departureDate":"VARCHAR","originAirport":"VARCHAR","destinationAirport":"VARCHAR","marketingAirline":"VARCHAR","operatingAirline":"VARCHAR"}}]}}}}') AS env
    FROM booking_feed WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END
),
ids AS (
    SELECT line_id, arrived_at, env."timestamp" AS ts_text,
           env.event.DataElement.travelrecord.recordLocator AS record_locator,
           env.event.DataElement.travelrecord.envelopNumber AS envelop_number
    FROM feed_obj
),
ok AS (SELECT * FROM ids WHERE record_locator IS NOT NULL AND envelop_number IS NOT NULL),
landed AS (
    SELECT DISTINCT event.DataElement.travelrecord.recordLocator AS record_locator,
           event.DataElement.travelrecord.envelopNumber AS envelop_number
    FROM booking_events
    WHERE event.DataElement.travelrecord.recordLocator IS NOT NULL AND event.DataElement.travelrecord.envelopNumber IS NOT NULL
),
firsts AS (SELECT record_locator, envelop_number, min(line_id) AS first_line_id FROM ok GROUP BY ALL)
SELECT o.line_id, o.record_locator, o.envelop_number, l.record_locator IS NOT NULL AS already_landed, f.first_line_id
FROM ok o JOIN firsts f USING (record_locator, envelop_number)
LEFT JOIN landed l USING (record_locator, envelop_number)
WHERE l.record_locator IS NOT NULL OR o.line_id > f.first_line_id
