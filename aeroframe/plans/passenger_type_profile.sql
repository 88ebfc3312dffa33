-- Entries, passengers and mean age per passenger type.
WITH pax AS (
    SELECT tr.recordLocator AS locator, tr.envelopNumber AS envelope, unnest(tr.passengersList) AS p
    FROM (SELECT event.DataElement.travelrecord AS tr FROM booking_events)
)
SELECT upper(trim(p.passengerType, ' ' || chr(9) || chr(10) || chr(13))) AS passenger_type, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT p.uci) AS BIGINT) AS passengers, avg(CASE WHEN regexp_full_match(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(p.age, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END) AS avg_age
FROM pax GROUP BY 1
