-- What publishing the dictionary would change in the store.
SELECT d.appid,
       CASE WHEN s.appid IS NULL THEN 'added' ELSE 'renamed' END AS change,
       s.appname AS old_name, d.appname AS new_name
FROM (SELECT appid, arg_max(appname, line_no) AS appname
   FROM (SELECT split_part(v, ':', 1) AS appid, split_part(v, ':', 2) AS appname, line_no
         FROM (SELECT regexp_replace(value, '\r$', '') AS v, line_no FROM app_dict_lines)
         WHERE contains(v, ':'))
   GROUP BY appid) d LEFT JOIN app_store s ON s.appid = d.appid
WHERE s.appid IS NULL OR s.appname IS DISTINCT FROM d.appname
