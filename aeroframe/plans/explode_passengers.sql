-- One row per passenger entry.
WITH ev AS (
    SELECT event.DataElement.travelrecord.recordLocator AS record_locator,
           event.DataElement.travelrecord.envelopNumber AS envelop_number, "timestamp", event.DataElement.travelrecord AS tr
    FROM booking_events
),
p AS (SELECT record_locator, envelop_number, "timestamp", unnest(tr.passengersList) AS p FROM ev)
SELECT record_locator, envelop_number, "timestamp", p.age, p.category, p.crid, p.passengerType, p.tattoo, p.uci, p.weight FROM p
