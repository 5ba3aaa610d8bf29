-- App ids of the log that the dictionary lacks.
SELECT appid, count(*) AS event_count,
       count(*) FILTER (WHERE appname IS NOT NULL AND appname <> '') AS named_count
FROM ad_events
WHERE appid IS NOT NULL AND appid <> '' AND appid NOT IN (SELECT appid FROM (SELECT appid, arg_max(appname, line_no) AS appname
   FROM (SELECT split_part(v, ':', 1) AS appid, split_part(v, ':', 2) AS appname, line_no
         FROM (SELECT regexp_replace(value, '\r$', '') AS v, line_no FROM app_dict_lines)
         WHERE contains(v, ':'))
   GROUP BY appid))
GROUP BY appid
