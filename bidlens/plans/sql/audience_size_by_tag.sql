-- Identified users and events per tag.
SELECT tag, count(*) AS users, CAST(sum(weight) AS BIGINT) AS events FROM (SELECT user_id, tag, count(*) AS weight
 FROM (SELECT user_id, unnest(tags) AS tag FROM (SELECT e.sessionid, coalesce((list_filter([CASE WHEN imei <> '' THEN upper(imei) END, CASE WHEN imeimd5 <> '' THEN 'IMD:' || upper(imeimd5) END, CASE WHEN imeisha1 <> '' THEN 'IMS:' || upper(imeisha1) END, CASE WHEN idfa <> '' THEN 'ID:' || upper(idfa) END, CASE WHEN idfamd5 <> '' THEN 'IDM:' || upper(idfamd5) END, CASE WHEN idfasha1 <> '' THEN 'IDS:' || upper(idfasha1) END, CASE WHEN mac <> '' THEN 'MAC:' || upper(mac) END, CASE WHEN macmd5 <> '' THEN 'MACM:' || upper(macmd5) END, CASE WHEN macsha1 <> '' THEN 'MACS:' || upper(macsha1) END, CASE WHEN androidid <> '' THEN 'AD:' || upper(androidid) END, CASE WHEN androididmd5 <> '' THEN 'ADM:' || upper(androididmd5) END, CASE WHEN androididsha1 <> '' THEN 'IMS:' || upper(androididsha1) END, CASE WHEN openudid <> '' THEN 'OP:' || upper(openudid) END, CASE WHEN openudidmd5 <> '' THEN 'OPM:' || upper(openudidmd5) END, CASE WHEN openudidsha1 <> '' THEN 'OPS:' || upper(openudidsha1) END], lambda x: x IS NOT NULL))[1], 'ANON:' || md5(sessionid)) AS user_id, (imei <> '' OR imeimd5 <> '' OR imeisha1 <> '' OR idfa <> '' OR idfamd5 <> '' OR idfasha1 <> '' OR mac <> '' OR macmd5 <> '' OR macsha1 <> '' OR androidid <> '' OR androididmd5 <> '' OR androididsha1 <> '' OR openudid <> '' OR openudidmd5 <> '' OR openudidsha1 <> '') AS identified, list_sort(list_distinct(list_filter([
         CASE WHEN coalesce(adspacetype, 0) > 9 THEN 'LC' || coalesce(adspacetype, 0) ELSE 'LC0' || coalesce(adspacetype, 0) END,
         'LN' || CASE WHEN adspacetypename IS NULL OR adspacetypename = '' THEN '未知类型' ELSE adspacetypename END,
         'APP ' || coalesce(nullif(e.appname, ''), d.appname, '未知appName'),
         'CN ' || coalesce(adplatformproviderid, 0),
         CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END,
         CASE WHEN networkmannername = 'WIFI ' THEN 'D00020001 ' WHEN networkmannername = '4G  ' THEN 'D00020002 '
              WHEN networkmannername = '3G  ' THEN 'D00020003 ' WHEN networkmannername = '2G  ' THEN 'D00020004 '
              ELSE 'D00020005 ' END,
         CASE WHEN regexp_replace(ispname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '移动' THEN 'D00030001 ' WHEN regexp_replace(ispname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '联通' THEN 'D00030002 '
              WHEN regexp_replace(ispname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '电信' THEN 'D00030003 ' ELSE 'D00030004 ' END,
         CASE WHEN provincename <> '' THEN 'ZP' || provincename END,
         CASE WHEN cityname <> '' THEN 'ZC' || cityname END
       ] || CASE WHEN keywords IS NULL THEN ['K未知'] ELSE list_transform(list_filter(list_distinct(string_split(keywords, '|')), lambda w: (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND NOT list_contains(sw.stop, w)), lambda w: 'K' || w) END, lambda x: x IS NOT NULL))) AS tags
 FROM ad_events e LEFT JOIN (SELECT appid, arg_max(appname, line_no) AS appname
   FROM (SELECT split_part(v, ':', 1) AS appid, split_part(v, ':', 2) AS appname, line_no
         FROM (SELECT regexp_replace(value, '\r$', '') AS v, line_no FROM app_dict_lines)
         WHERE contains(v, ':'))
   GROUP BY appid) d ON e.appid = d.appid CROSS JOIN (SELECT list(DISTINCT word) AS stop FROM stop_words) sw) WHERE identified)
 GROUP BY user_id, tag) GROUP BY tag
