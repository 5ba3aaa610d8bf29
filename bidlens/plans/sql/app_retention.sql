-- Users per app, day of their first visit and days since then, and their share of that first day's users.
WITH v AS (SELECT DISTINCT appid, coalesce((list_filter([CASE WHEN imei <> '' THEN upper(imei) END, CASE WHEN imeimd5 <> '' THEN 'IMD:' || upper(imeimd5) END, CASE WHEN imeisha1 <> '' THEN 'IMS:' || upper(imeisha1) END, CASE WHEN idfa <> '' THEN 'ID:' || upper(idfa) END, CASE WHEN idfamd5 <> '' THEN 'IDM:' || upper(idfamd5) END, CASE WHEN idfasha1 <> '' THEN 'IDS:' || upper(idfasha1) END, CASE WHEN mac <> '' THEN 'MAC:' || upper(mac) END, CASE WHEN macmd5 <> '' THEN 'MACM:' || upper(macmd5) END, CASE WHEN macsha1 <> '' THEN 'MACS:' || upper(macsha1) END, CASE WHEN androidid <> '' THEN 'AD:' || upper(androidid) END, CASE WHEN androididmd5 <> '' THEN 'ADM:' || upper(androididmd5) END, CASE WHEN androididsha1 <> '' THEN 'IMS:' || upper(androididsha1) END, CASE WHEN openudid <> '' THEN 'OP:' || upper(openudid) END, CASE WHEN openudidmd5 <> '' THEN 'OPM:' || upper(openudidmd5) END, CASE WHEN openudidsha1 <> '' THEN 'OPS:' || upper(openudidsha1) END], lambda x: x IS NOT NULL))[1], 'ANON:' || md5(sessionid)) AS u,
                  CASE WHEN regexp_matches(requestdate, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})')
            THEN CAST(try_strptime(replace(substr(requestdate, 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS d
           FROM ad_events WHERE appid <> '' AND len(list_filter([CASE WHEN imei <> '' THEN upper(imei) END, CASE WHEN imeimd5 <> '' THEN 'IMD:' || upper(imeimd5) END, CASE WHEN imeisha1 <> '' THEN 'IMS:' || upper(imeisha1) END, CASE WHEN idfa <> '' THEN 'ID:' || upper(idfa) END, CASE WHEN idfamd5 <> '' THEN 'IDM:' || upper(idfamd5) END, CASE WHEN idfasha1 <> '' THEN 'IDS:' || upper(idfasha1) END, CASE WHEN mac <> '' THEN 'MAC:' || upper(mac) END, CASE WHEN macmd5 <> '' THEN 'MACM:' || upper(macmd5) END, CASE WHEN macsha1 <> '' THEN 'MACS:' || upper(macsha1) END, CASE WHEN androidid <> '' THEN 'AD:' || upper(androidid) END, CASE WHEN androididmd5 <> '' THEN 'ADM:' || upper(androididmd5) END, CASE WHEN androididsha1 <> '' THEN 'IMS:' || upper(androididsha1) END, CASE WHEN openudid <> '' THEN 'OP:' || upper(openudid) END, CASE WHEN openudidmd5 <> '' THEN 'OPM:' || upper(openudidmd5) END, CASE WHEN openudidsha1 <> '' THEN 'OPS:' || upper(openudidsha1) END], lambda x: x IS NOT NULL)) > 0),
     f AS (SELECT appid, d, min(d) OVER (PARTITION BY appid, u) AS first_date FROM v WHERE d IS NOT NULL),
     c AS (SELECT appid, first_date, CAST(d - first_date AS INT) AS day_offset, count(*) AS users FROM f GROUP BY ALL)
SELECT *, users / first_value(users) OVER (PARTITION BY appid, first_date ORDER BY day_offset) AS retention FROM c
