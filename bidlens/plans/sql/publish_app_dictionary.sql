-- The app-name store after upserting the dictionary.
SELECT appid, appname FROM (SELECT appid, arg_max(appname, line_no) AS appname
   FROM (SELECT split_part(v, ':', 1) AS appid, split_part(v, ':', 2) AS appname, line_no
         FROM (SELECT regexp_replace(value, '\r$', '') AS v, line_no FROM app_dict_lines)
         WHERE contains(v, ':'))
   GROUP BY appid)
UNION ALL
SELECT s.appid, s.appname FROM app_store s WHERE s.appid NOT IN (SELECT appid FROM (SELECT appid, arg_max(appname, line_no) AS appname
   FROM (SELECT split_part(v, ':', 1) AS appid, split_part(v, ':', 2) AS appname, line_no
         FROM (SELECT regexp_replace(value, '\r$', '') AS v, line_no FROM app_dict_lines)
         WHERE contains(v, ':'))
   GROUP BY appid))
