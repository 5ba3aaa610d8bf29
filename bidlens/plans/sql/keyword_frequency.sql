-- Events and distinct users per keyword tag.
SELECT tag, count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM (SELECT coalesce((list_filter([CASE WHEN imei <> '' THEN upper(imei) END, CASE WHEN imeimd5 <> '' THEN 'IMD:' || upper(imeimd5) END, CASE WHEN imeisha1 <> '' THEN 'IMS:' || upper(imeisha1) END, CASE WHEN idfa <> '' THEN 'ID:' || upper(idfa) END, CASE WHEN idfamd5 <> '' THEN 'IDM:' || upper(idfamd5) END, CASE WHEN idfasha1 <> '' THEN 'IDS:' || upper(idfasha1) END, CASE WHEN mac <> '' THEN 'MAC:' || upper(mac) END, CASE WHEN macmd5 <> '' THEN 'MACM:' || upper(macmd5) END, CASE WHEN macsha1 <> '' THEN 'MACS:' || upper(macsha1) END, CASE WHEN androidid <> '' THEN 'AD:' || upper(androidid) END, CASE WHEN androididmd5 <> '' THEN 'ADM:' || upper(androididmd5) END, CASE WHEN androididsha1 <> '' THEN 'IMS:' || upper(androididsha1) END, CASE WHEN openudid <> '' THEN 'OP:' || upper(openudid) END, CASE WHEN openudidmd5 <> '' THEN 'OPM:' || upper(openudidmd5) END, CASE WHEN openudidsha1 <> '' THEN 'OPS:' || upper(openudidsha1) END], lambda x: x IS NOT NULL))[1], 'ANON:' || md5(sessionid)) AS user_id, unnest(CASE WHEN keywords IS NULL THEN ['K未知'] ELSE list_transform(list_filter(list_distinct(string_split(keywords, '|')), lambda w: (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND NOT list_contains(sw.stop, w)), lambda w: 'K' || w) END) AS tag FROM ad_events CROSS JOIN (SELECT list(DISTINCT word) AS stop FROM stop_words) sw)
WHERE tag <> 'K未知'
GROUP BY tag
