-- Events, first and last valid event time and distinct apps per user.
SELECT user_id, count(*) AS event_count, min(t) AS first_seen, max(t) AS last_seen,
       count(DISTINCT appid) FILTER (WHERE appid <> '') AS app_count
FROM (SELECT coalesce((list_filter([CASE WHEN imei <> '' THEN upper(imei) END, CASE WHEN imeimd5 <> '' THEN 'IMD:' || upper(imeimd5) END, CASE WHEN imeisha1 <> '' THEN 'IMS:' || upper(imeisha1) END, CASE WHEN idfa <> '' THEN 'ID:' || upper(idfa) END, CASE WHEN idfamd5 <> '' THEN 'IDM:' || upper(idfamd5) END, CASE WHEN idfasha1 <> '' THEN 'IDS:' || upper(idfasha1) END, CASE WHEN mac <> '' THEN 'MAC:' || upper(mac) END, CASE WHEN macmd5 <> '' THEN 'MACM:' || upper(macmd5) END, CASE WHEN macsha1 <> '' THEN 'MACS:' || upper(macsha1) END, CASE WHEN androidid <> '' THEN 'AD:' || upper(androidid) END, CASE WHEN androididmd5 <> '' THEN 'ADM:' || upper(androididmd5) END, CASE WHEN androididsha1 <> '' THEN 'IMS:' || upper(androididsha1) END, CASE WHEN openudid <> '' THEN 'OP:' || upper(openudid) END, CASE WHEN openudidmd5 <> '' THEN 'OPM:' || upper(openudidmd5) END, CASE WHEN openudidsha1 <> '' THEN 'OPS:' || upper(openudidsha1) END], lambda x: x IS NOT NULL))[1], 'ANON:' || md5(sessionid)) AS user_id, CASE WHEN regexp_full_match(requestdate, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN strftime(try_strptime(replace(requestdate, '/', '-'), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') END AS t, appid FROM ad_events)
GROUP BY user_id
