-- Airport codes held by two or more rows.
SELECT iata, CAST(count(*) AS BIGINT) AS airport_rows, CAST(count(DISTINCT country) AS BIGINT) AS countries,
       list_sort(list(airport_id)) AS airport_ids
FROM airports WHERE NOT (iata IS NULL OR iata = '' OR iata = '\N')
GROUP BY iata HAVING count(*) >= 2
