-- Raw lines per province and city from comma fields 24 and 25.
SELECT f[25] AS provincename, f[26] AS cityname, count(*) AS event_count
FROM (SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM raw_log_lines)
WHERE len(f) >= 26
GROUP BY 1, 2
