-- The twenty app names with the highest row-rule spend.
SELECT CAST(row_number() OVER (ORDER BY dsp_spend DESC, appname) AS INTEGER) AS spend_rank,
       appname, dsp_spend, wins
FROM (SELECT appname,
             count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1) AS wins,
             sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid >= 200000 AND adcreativeid >= 200000
                      THEN winprice / 1000.0 ELSE 0.0 END) AS dsp_spend
      FROM (SELECT coalesce(nullif(e.appname, ''), d.appname, '未知appname') AS appname,
       coalesce(requestmode, 0) AS requestmode, coalesce(processnode, 0) AS processnode,
       coalesce(adplatformproviderid, 0) AS adplatformproviderid, coalesce(iseffective, 0) AS iseffective,
       coalesce(isbilling, 0) AS isbilling, coalesce(isbid, 0) AS isbid, coalesce(iswin, 0) AS iswin,
       coalesce(adorderid, 0) AS adorderid, coalesce(adcreativeid, 0) AS adcreativeid,
       coalesce(winprice, 0.0) AS winprice, coalesce(adpayment, 0.0) AS adpayment
            FROM ad_events e LEFT JOIN (SELECT appid, arg_max(appname, line_no) AS appname
   FROM (SELECT split_part(v, ':', 1) AS appid, split_part(v, ':', 2) AS appname, line_no
         FROM (SELECT regexp_replace(value, '\r$', '') AS v, line_no FROM app_dict_lines)
         WHERE contains(v, ':'))
   GROUP BY appid) d ON e.appid = d.appid
            WHERE e.appid IS NOT NULL AND e.appid <> '')
      GROUP BY appname)
ORDER BY dsp_spend DESC, appname
LIMIT 20
