-- Events, impressions and clicks per province and event hour.
SELECT provincename,
       CASE WHEN regexp_full_match(requestdate, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND try_strptime(replace(requestdate, '/', '-'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN strftime(try_strptime(replace(requestdate, '/', '-'), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:00:00') END AS event_hour,
       count(*) AS event_count,
       count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
       count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks
FROM ad_events
GROUP BY ALL
