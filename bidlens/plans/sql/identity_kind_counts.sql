-- How often each identity column identifies an event.
WITH w AS (SELECT *, CASE WHEN imei <> '' THEN 'imei' WHEN imeimd5 <> '' THEN 'imeimd5' WHEN imeisha1 <> '' THEN 'imeisha1' WHEN idfa <> '' THEN 'idfa' WHEN idfamd5 <> '' THEN 'idfamd5' WHEN idfasha1 <> '' THEN 'idfasha1' WHEN mac <> '' THEN 'mac' WHEN macmd5 <> '' THEN 'macmd5' WHEN macsha1 <> '' THEN 'macsha1' WHEN androidid <> '' THEN 'androidid' WHEN androididmd5 <> '' THEN 'androididmd5' WHEN androididsha1 <> '' THEN 'androididsha1' WHEN openudid <> '' THEN 'openudid' WHEN openudidmd5 <> '' THEN 'openudidmd5' WHEN openudidsha1 <> '' THEN 'openudidsha1' ELSE 'none' END AS winner FROM ad_events)
SELECT * FROM (
SELECT 'imei' AS identity_column, count(*) FILTER (WHERE winner = 'imei') AS event_count, count(*) FILTER (WHERE imei <> '') AS present_count FROM w
UNION ALL
SELECT 'imeimd5' AS identity_column, count(*) FILTER (WHERE winner = 'imeimd5') AS event_count, count(*) FILTER (WHERE imeimd5 <> '') AS present_count FROM w
UNION ALL
SELECT 'imeisha1' AS identity_column, count(*) FILTER (WHERE winner = 'imeisha1') AS event_count, count(*) FILTER (WHERE imeisha1 <> '') AS present_count FROM w
UNION ALL
SELECT 'idfa' AS identity_column, count(*) FILTER (WHERE winner = 'idfa') AS event_count, count(*) FILTER (WHERE idfa <> '') AS present_count FROM w
UNION ALL
SELECT 'idfamd5' AS identity_column, count(*) FILTER (WHERE winner = 'idfamd5') AS event_count, count(*) FILTER (WHERE idfamd5 <> '') AS present_count FROM w
UNION ALL
SELECT 'idfasha1' AS identity_column, count(*) FILTER (WHERE winner = 'idfasha1') AS event_count, count(*) FILTER (WHERE idfasha1 <> '') AS present_count FROM w
UNION ALL
SELECT 'mac' AS identity_column, count(*) FILTER (WHERE winner = 'mac') AS event_count, count(*) FILTER (WHERE mac <> '') AS present_count FROM w
UNION ALL
SELECT 'macmd5' AS identity_column, count(*) FILTER (WHERE winner = 'macmd5') AS event_count, count(*) FILTER (WHERE macmd5 <> '') AS present_count FROM w
UNION ALL
SELECT 'macsha1' AS identity_column, count(*) FILTER (WHERE winner = 'macsha1') AS event_count, count(*) FILTER (WHERE macsha1 <> '') AS present_count FROM w
UNION ALL
SELECT 'androidid' AS identity_column, count(*) FILTER (WHERE winner = 'androidid') AS event_count, count(*) FILTER (WHERE androidid <> '') AS present_count FROM w
UNION ALL
SELECT 'androididmd5' AS identity_column, count(*) FILTER (WHERE winner = 'androididmd5') AS event_count, count(*) FILTER (WHERE androididmd5 <> '') AS present_count FROM w
UNION ALL
SELECT 'androididsha1' AS identity_column, count(*) FILTER (WHERE winner = 'androididsha1') AS event_count, count(*) FILTER (WHERE androididsha1 <> '') AS present_count FROM w
UNION ALL
SELECT 'openudid' AS identity_column, count(*) FILTER (WHERE winner = 'openudid') AS event_count, count(*) FILTER (WHERE openudid <> '') AS present_count FROM w
UNION ALL
SELECT 'openudidmd5' AS identity_column, count(*) FILTER (WHERE winner = 'openudidmd5') AS event_count, count(*) FILTER (WHERE openudidmd5 <> '') AS present_count FROM w
UNION ALL
SELECT 'openudidsha1' AS identity_column, count(*) FILTER (WHERE winner = 'openudidsha1') AS event_count, count(*) FILTER (WHERE openudidsha1 <> '') AS present_count FROM w
UNION ALL
SELECT 'none' AS identity_column, count(*) FILTER (WHERE winner = 'none') AS event_count, count(*) FILTER (WHERE winner = 'none') AS present_count FROM w
) WHERE event_count > 0
