-- Record times parsed.
WITH f AS (
    SELECT event.DataElement.travelrecord.creationDate AS c, unnest(event.DataElement.travelrecord.productsList).flight AS f FROM booking_events
)
SELECT c AS creation_text, CASE WHEN regexp_full_match(c, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(c, '%Y-%m-%dT%H:%M:%SZ') END AS creation, f.departureDate AS departure_text, CASE WHEN regexp_full_match(f.departureDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(f.departureDate, '%Y-%m-%dT%H:%M:%SZ') END AS departure,
       f.arrivalDate AS arrival_text, CASE WHEN regexp_full_match(f.arrivalDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(f.arrivalDate, '%Y-%m-%dT%H:%M:%SZ') END AS arrival FROM f
