-- Envelopes delivered more than once as identical rows.
SELECT event.DataElement.travelrecord.recordLocator AS record_locator,
       event.DataElement.travelrecord.envelopNumber AS envelop_number,
       "timestamp", CAST(count(*) AS BIGINT) AS copies
FROM booking_events
GROUP BY "timestamp", event
HAVING count(*) >= 2
