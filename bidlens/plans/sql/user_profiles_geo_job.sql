-- Tag weights of all users with the business-area tag from the refreshed cache.
SELECT user_id, tag, count(*) AS weight
FROM (SELECT user_id, unnest(tags) AS tag FROM (SELECT coalesce((list_filter([CASE WHEN imei <> '' THEN upper(imei) END, CASE WHEN imeimd5 <> '' THEN 'IMD:' || upper(imeimd5) END, CASE WHEN imeisha1 <> '' THEN 'IMS:' || upper(imeisha1) END, CASE WHEN idfa <> '' THEN 'ID:' || upper(idfa) END, CASE WHEN idfamd5 <> '' THEN 'IDM:' || upper(idfamd5) END, CASE WHEN idfasha1 <> '' THEN 'IDS:' || upper(idfasha1) END, CASE WHEN mac <> '' THEN 'MAC:' || upper(mac) END, CASE WHEN macmd5 <> '' THEN 'MACM:' || upper(macmd5) END, CASE WHEN macsha1 <> '' THEN 'MACS:' || upper(macsha1) END, CASE WHEN androidid <> '' THEN 'AD:' || upper(androidid) END, CASE WHEN androididmd5 <> '' THEN 'ADM:' || upper(androididmd5) END, CASE WHEN androididsha1 <> '' THEN 'IMS:' || upper(androididsha1) END, CASE WHEN openudid <> '' THEN 'OP:' || upper(openudid) END, CASE WHEN openudidmd5 <> '' THEN 'OPM:' || upper(openudidmd5) END, CASE WHEN openudidsha1 <> '' THEN 'OPS:' || upper(openudidsha1) END], lambda x: x IS NOT NULL))[1], 'ANON:' || md5(sessionid)) AS user_id, list_sort(list_distinct(list_filter([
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
       ] || CASE WHEN keywords IS NULL THEN ['K未知'] ELSE list_transform(list_filter(list_distinct(string_split(keywords, '|')), lambda w: (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND NOT list_contains(sw.stop, w)), lambda w: 'K' || w) END || ['Q' || coalesce(r.business, '')], lambda x: x IS NOT NULL))) AS tags
 FROM (SELECT *, CASE WHEN la IS NOT NULL AND lo IS NOT NULL THEN substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 0) & 31) + 1 AS INTEGER), 1) END AS geohash
 FROM (SELECT *, (((gx >> 0) & 1) << 1) | (((gy >> 0) & 1) << 0) | (((gx >> 1) & 1) << 3) | (((gy >> 1) & 1) << 2) | (((gx >> 2) & 1) << 5) | (((gy >> 2) & 1) << 4) | (((gx >> 3) & 1) << 7) | (((gy >> 3) & 1) << 6) | (((gx >> 4) & 1) << 9) | (((gy >> 4) & 1) << 8) | (((gx >> 5) & 1) << 11) | (((gy >> 5) & 1) << 10) | (((gx >> 6) & 1) << 13) | (((gy >> 6) & 1) << 12) | (((gx >> 7) & 1) << 15) | (((gy >> 7) & 1) << 14) | (((gx >> 8) & 1) << 17) | (((gy >> 8) & 1) << 16) | (((gx >> 9) & 1) << 19) | (((gy >> 9) & 1) << 18) | (((gx >> 10) & 1) << 21) | (((gy >> 10) & 1) << 20) | (((gx >> 11) & 1) << 23) | (((gy >> 11) & 1) << 22) | (((gx >> 12) & 1) << 25) | (((gy >> 12) & 1) << 24) | (((gx >> 13) & 1) << 27) | (((gy >> 13) & 1) << 26) | (((gx >> 14) & 1) << 29) | (((gy >> 14) & 1) << 28) | (((gx >> 15) & 1) << 31) | (((gy >> 15) & 1) << 30) | (((gx >> 16) & 1) << 33) | (((gy >> 16) & 1) << 32) | (((gx >> 17) & 1) << 35) | (((gy >> 17) & 1) << 34) | (((gx >> 18) & 1) << 37) | (((gy >> 18) & 1) << 36) | (((gx >> 19) & 1) << 39) | (((gy >> 19) & 1) << 38) AS code
       FROM (SELECT *, CAST(least(floor((lo + 180.0) / 360.0 * 1048576), 1048575) AS BIGINT) AS gx, CAST(least(floor((la + 90.0) / 180.0 * 1048576), 1048575) AS BIGINT) AS gy
             FROM (SELECT *, CASE WHEN regexp_full_match(lat, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) BETWEEN -90 AND 90 THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS la, CASE WHEN regexp_full_match(long, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(regexp_replace(long, '^\s+|\s+$', '', 'g') AS DOUBLE) BETWEEN -180 AND 180 THEN TRY_CAST(regexp_replace(long, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lo FROM ad_events)))) e LEFT JOIN (SELECT appid, arg_max(appname, line_no) AS appname
   FROM (SELECT split_part(v, ':', 1) AS appid, split_part(v, ':', 2) AS appname, line_no
         FROM (SELECT regexp_replace(value, '\r$', '') AS v, line_no FROM app_dict_lines)
         WHERE contains(v, ':'))
   GROUP BY appid) d ON e.appid = d.appid LEFT JOIN (SELECT geohash, business FROM area_cache WHERE business <> ''
 UNION ALL
 SELECT geohash, arg_max(business, (fetched_at, business)) FROM (SELECT geohash, fetched_at,
        CASE WHEN starts_with(body, 'renderReverse&&renderReverse(') AND ends_with(body, ')') AND json_valid(substr(body, 30, length(body) - 30))
             THEN coalesce(
                 CASE WHEN json_type(substr(body, 30, length(body) - 30), '$.result.business') = 'VARCHAR'
                      THEN nullif(json_extract_string(substr(body, 30, length(body) - 30), '$.result.business'), '') END,
                 CASE WHEN json_type(substr(body, 30, length(body) - 30), '$.pois[0].tag') = 'VARCHAR'
                      THEN nullif(json_extract_string(substr(body, 30, length(body) - 30), '$.pois[0].tag'), '') END,
                 '')
             ELSE '' END AS business
 FROM geocoder_responses)
 WHERE business <> '' AND geohash NOT IN (SELECT geohash FROM area_cache WHERE business <> '')
 GROUP BY geohash
 UNION ALL
 SELECT geohash, business FROM area_cache
 WHERE business = '' AND geohash NOT IN (SELECT geohash FROM (SELECT geohash, fetched_at,
        CASE WHEN starts_with(body, 'renderReverse&&renderReverse(') AND ends_with(body, ')') AND json_valid(substr(body, 30, length(body) - 30))
             THEN coalesce(
                 CASE WHEN json_type(substr(body, 30, length(body) - 30), '$.result.business') = 'VARCHAR'
                      THEN nullif(json_extract_string(substr(body, 30, length(body) - 30), '$.result.business'), '') END,
                 CASE WHEN json_type(substr(body, 30, length(body) - 30), '$.pois[0].tag') = 'VARCHAR'
                      THEN nullif(json_extract_string(substr(body, 30, length(body) - 30), '$.pois[0].tag'), '') END,
                 '')
             ELSE '' END AS business
 FROM geocoder_responses) WHERE business <> '')) r ON r.geohash = e.geohash CROSS JOIN (SELECT list(DISTINCT word) AS stop FROM stop_words) sw))
GROUP BY user_id, tag
