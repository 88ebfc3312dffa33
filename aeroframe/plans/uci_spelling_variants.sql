-- Passenger ids with several spellings differing by case or white space.
WITH pax AS (
    SELECT tr.recordLocator AS locator, tr.envelopNumber AS envelope, unnest(tr.passengersList) AS p
    FROM (SELECT event.DataElement.travelrecord AS tr FROM booking_events)
),
ids AS (SELECT p.uci AS uci, upper(trim(p.uci, ' ' || chr(9) || chr(10) || chr(13))) AS canonical_uci FROM pax WHERE p.uci IS NOT NULL)
SELECT canonical_uci, CAST(count(DISTINCT uci) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS entries
FROM ids WHERE canonical_uci <> ''
GROUP BY canonical_uci HAVING count(DISTINCT uci) >= 2
