-- Records per number of distinct envelopes.
WITH env AS (
    SELECT * FROM (
        SELECT tr.recordLocator AS locator, CASE WHEN regexp_full_match(tr.envelopNumber, '[+-]?\d{1,18}') THEN TRY_CAST(tr.envelopNumber AS BIGINT) END AS envelope,
               CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time, tr
        FROM (SELECT "timestamp" AS ts_text, event.DataElement.travelrecord AS tr FROM booking_events)
    ) WHERE locator IS NOT NULL AND envelope IS NOT NULL
),
per_record AS (SELECT locator, count(DISTINCT envelope) AS envelopes FROM env GROUP BY locator)
SELECT CAST(envelopes AS BIGINT) AS envelopes, CAST(count(*) AS BIGINT) AS records FROM per_record GROUP BY 1
