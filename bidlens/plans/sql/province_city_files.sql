-- Raw-line city counts as read back from one folder per province ('' reads as NULL).
SELECT nullif(provincename, '') AS provincename, cityname, event_count
FROM (SELECT f[25] AS provincename, f[26] AS cityname, count(*) AS event_count
FROM (SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM raw_log_lines)
WHERE len(f) >= 26
GROUP BY 1, 2)
