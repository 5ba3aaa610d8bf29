-- Events per province.
SELECT provincename, count(*) AS event_count
FROM ad_events
GROUP BY provincename
