-- Passenger entries and distinct ids per age quality class.
WITH pax AS (
    SELECT tr.recordLocator AS locator, tr.envelopNumber AS envelope, unnest(tr.passengersList) AS p
    FROM (SELECT event.DataElement.travelrecord AS tr FROM booking_events)
),
classed AS (
    SELECT p.uci AS uci,
           CASE WHEN p.age IS NULL THEN 'missing'
                WHEN CASE WHEN regexp_full_match(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END IS NULL THEN 'not_a_number'
                WHEN CASE WHEN regexp_full_match(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END < 0 THEN 'negative'
                WHEN CASE WHEN regexp_full_match(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END > 120 THEN 'over_120'
                ELSE 'in_range' END AS age_class
    FROM pax
),
classes AS (SELECT unnest(['missing', 'not_a_number', 'negative', 'over_120', 'in_range']) AS age_class)
SELECT c.age_class, CAST(count(k.age_class) AS BIGINT) AS entries, CAST(count(DISTINCT k.uci) AS BIGINT) AS distinct_uci
FROM classes c LEFT JOIN classed k USING (age_class)
GROUP BY c.age_class
