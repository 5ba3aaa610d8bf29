-- Each click with the latest impression of its user and platform that isn't later.
WITH e AS (SELECT row_number() OVER () AS n, sessionid, adplatformproviderid AS p, requestmode, coalesce((list_filter([CASE WHEN imei <> '' THEN upper(imei) END, CASE WHEN imeimd5 <> '' THEN 'IMD:' || upper(imeimd5) END, CASE WHEN imeisha1 <> '' THEN 'IMS:' || upper(imeisha1) END, CASE WHEN idfa <> '' THEN 'ID:' || upper(idfa) END, CASE WHEN idfamd5 <> '' THEN 'IDM:' || upper(idfamd5) END, CASE WHEN idfasha1 <> '' THEN 'IDS:' || upper(idfasha1) END, CASE WHEN mac <> '' THEN 'MAC:' || upper(mac) END, CASE WHEN macmd5 <> '' THEN 'MACM:' || upper(macmd5) END, CASE WHEN macsha1 <> '' THEN 'MACS:' || upper(macsha1) END, CASE WHEN androidid <> '' THEN 'AD:' || upper(androidid) END, CASE WHEN androididmd5 <> '' THEN 'ADM:' || upper(androididmd5) END, CASE WHEN androididsha1 <> '' THEN 'IMS:' || upper(androididsha1) END, CASE WHEN openudid <> '' THEN 'OP:' || upper(openudid) END, CASE WHEN openudidmd5 <> '' THEN 'OPM:' || upper(openudidmd5) END, CASE WHEN openudidsha1 <> '' THEN 'OPS:' || upper(openudidsha1) END], lambda x: x IS NOT NULL))[1], 'ANON:' || md5(sessionid)) AS u,
                  CASE WHEN regexp_full_match(requestdate, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN strftime(try_strptime(replace(requestdate, '/', '-'), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') END AS t
           FROM ad_events WHERE iseffective = 1 AND requestmode IN (2, 3)),
     best AS (SELECT c.n, max({'t': i.t, 's': i.sessionid}) AS f FROM e c JOIN e i ON c.u = i.u AND c.p = i.p AND i.t <= c.t
              WHERE c.requestmode = 3 AND i.requestmode = 2 GROUP BY c.n)
SELECT sessionid, u AS user_id, p AS adplatformproviderid, f.s AS impression_sessionid,
       date_diff('second', CAST(f.t AS TIMESTAMP), CAST(t AS TIMESTAMP)) AS lag_seconds
FROM e LEFT JOIN best USING (n) WHERE requestmode = 3
