-- Events per province and city, values exactly as stored.
SELECT provincename, cityname, count(*) AS event_count
FROM ad_events
GROUP BY provincename, cityname
