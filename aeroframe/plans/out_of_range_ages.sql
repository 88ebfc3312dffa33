-- Passenger entries with an age outside 0..120.
WITH pax AS (
    SELECT tr.recordLocator AS locator, tr.envelopNumber AS envelope, unnest(tr.passengersList) AS p
    FROM (SELECT event.DataElement.travelrecord AS tr FROM booking_events)
)
SELECT locator AS record_locator, envelope AS envelop_number, p.tattoo AS tattoo, p.uci AS uci,
       p.age AS age_text, CASE WHEN regexp_full_match(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS age
FROM pax
WHERE CASE WHEN regexp_full_match(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END < 0 OR CASE WHEN regexp_full_match(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END > 120
