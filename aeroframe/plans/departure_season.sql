-- Season of each departure.
WITH d AS (SELECT unnest(event.DataElement.travelrecord.productsList).flight.departureDate AS departure_text FROM booking_events)
SELECT departure_text, CASE WHEN month(CASE WHEN regexp_full_match(departure_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(departure_text, '%Y-%m-%dT%H:%M:%SZ') END) IN (12, 1, 2) THEN 'Winter'
             WHEN month(CASE WHEN regexp_full_match(departure_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(departure_text, '%Y-%m-%dT%H:%M:%SZ') END) IN (3, 4, 5) THEN 'Spring'
             WHEN month(CASE WHEN regexp_full_match(departure_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(departure_text, '%Y-%m-%dT%H:%M:%SZ') END) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season FROM d
