-- Unknown object keys in landing lines, by path.
WITH RECURSIVE obj AS (
    SELECT line_id, CAST(line AS JSON) AS j FROM (SELECT line_id, CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END THEN line END AS line FROM booking_feed) WHERE line IS NOT NULL
),
layout AS (
    SELECT ['timestamp', 'event', 'event.DataElement', 'event.DataElement.travelrecord']
        || list_transform(['recordLocator', 'envelopNumber', 'attributeType', 'creationDate', 'passengersList', 'productsList'],
            lambda k: 'event.DataElement.travelrecord.' || k)
        || list_transform(['age', 'category', 'crid', 'passengerType', 'tattoo', 'uci', 'weight'],
            lambda k: 'event.DataElement.travelrecord.passengersList[].' || k)
        || list_transform(['aircraftType', 'bookingClass', 'bookingStatus', 'transportClass', 'type', 'flight',
            'flight.arrivalDate', 'flight.departureDate', 'flight.originAirport', 'flight.destinationAirport', 'flight.marketingAirline', 'flight.operatingAirline'],
            lambda k: 'event.DataElement.travelrecord.productsList[].' || k) AS paths
),
-- Every value below known keys only, and the unknown keys met on the way.
nodes AS (
    SELECT line_id, '' AS path, TRUE AS known, j FROM obj
    UNION ALL
    SELECT line_id, path || step, known, CASE WHEN known THEN json_extract(j, pointer) END
    FROM (
        SELECT line_id, path, j, step, pointer, step LIKE '[]%' OR list_contains(paths, path || step) AS known
        FROM (
            SELECT line_id, path, j, unnest(CASE json_type(j)
                WHEN 'OBJECT' THEN list_transform(json_keys(j), lambda k: {'step': CASE WHEN path = '' THEN k ELSE '.' || k END, 'pointer': '/' || k})
                WHEN 'ARRAY' THEN list_transform(range(CAST(json_array_length(j) AS BIGINT)), lambda i: {'step': '[]', 'pointer': '/' || i})
            END, recursive := true)
            FROM nodes WHERE known
        ), layout
    )
)
SELECT path, CAST(count(DISTINCT line_id) AS BIGINT) AS lines FROM nodes WHERE NOT known GROUP BY 1
