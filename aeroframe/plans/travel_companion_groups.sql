-- Connected groups of passenger ids sharing a passenger list (reachability by recursion).
WITH RECURSIVE lists AS (
    SELECT list_filter(event.DataElement.travelrecord.passengersList, lambda p: p.uci IS NOT NULL) AS ps
    FROM booking_events
),
members AS (
    SELECT unnest(ps).uci AS uci, list_min([p.uci FOR p IN ps]) AS anchor FROM lists WHERE len(ps) > 0
),
nodes AS (SELECT DISTINCT uci FROM members),
links AS (
    SELECT uci AS a, anchor AS b FROM members WHERE uci <> anchor
    UNION SELECT anchor, uci FROM members WHERE uci <> anchor
),
reach(node, label) AS (
    SELECT uci, uci FROM nodes
    UNION
    SELECT l.b, r.label FROM reach r JOIN links l ON l.a = r.node
),
groups AS (SELECT node AS uci, min(label) AS group_id FROM reach GROUP BY node)
SELECT uci, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM groups
