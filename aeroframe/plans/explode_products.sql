-- One row per product entry.
WITH ev AS (
    SELECT event.DataElement.travelrecord.recordLocator AS record_locator,
           event.DataElement.travelrecord.envelopNumber AS envelop_number, "timestamp", event.DataElement.travelrecord AS tr
    FROM booking_events
),
p AS (SELECT record_locator, envelop_number, "timestamp", unnest(tr.productsList) AS p FROM ev)
SELECT record_locator, envelop_number, "timestamp", p.aircraftType, p.bookingClass, p.bookingStatus, p.transportClass, p."type",
       p.flight.arrivalDate, p.flight.departureDate, p.flight.originAirport, p.flight.destinationAirport,
       p.flight.marketingAirline, p.flight.operatingAirline FROM p
