-- The three busiest cities of each province.
SELECT provincename, CAST(city_rank AS INTEGER) AS city_rank, cityname, event_count
FROM (SELECT *, row_number() OVER (PARTITION BY provincename ORDER BY event_count DESC, cityname) AS city_rank
      FROM (SELECT provincename, cityname, count(*) AS event_count FROM ad_events
            WHERE provincename IS NOT NULL AND cityname IS NOT NULL GROUP BY 1, 2))
WHERE city_rank <= 3
