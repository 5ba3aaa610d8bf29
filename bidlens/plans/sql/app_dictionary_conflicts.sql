-- App ids named in more than one way by the dictionary.
SELECT appid, CAST(count(DISTINCT appname) AS BIGINT) AS name_count,
       list_sort(list_distinct(list(appname))) AS names,
       arg_max(appname, line_no) AS winning_name
FROM (SELECT split_part(v, ':', 1) AS appid, split_part(v, ':', 2) AS appname, line_no
      FROM (SELECT regexp_replace(value, '\r$', '') AS v, line_no FROM app_dict_lines)
      WHERE contains(v, ':'))
GROUP BY appid
HAVING count(DISTINCT appname) >= 2
