-- The area cache refreshed with the stored answers.
SELECT * FROM (SELECT geohash, business FROM area_cache WHERE business <> ''
 UNION ALL
 SELECT geohash, arg_max(business, (fetched_at, business)) FROM (SELECT geohash, fetched_at,
        CASE WHEN starts_with(body, 'renderReverse&&renderReverse(') AND ends_with(body, ')') AND json_valid(substr(body, 30, length(body) - 30))
             THEN coalesce(
                 CASE WHEN json_type(substr(body, 30, length(body) - 30), '$.result.business') = 'VARCHAR'
                      THEN nullif(json_extract_string(substr(body, 30, length(body) - 30), '$.result.business'), '') END,
                 CASE WHEN json_type(substr(body, 30, length(body) - 30), '$.pois[0].tag') = 'VARCHAR'
                      THEN nullif(json_extract_string(substr(body, 30, length(body) - 30), '$.pois[0].tag'), '') END,
                 '')
             ELSE '' END AS business
 FROM geocoder_responses)
 WHERE business <> '' AND geohash NOT IN (SELECT geohash FROM area_cache WHERE business <> '')
 GROUP BY geohash
 UNION ALL
 SELECT geohash, business FROM area_cache
 WHERE business = '' AND geohash NOT IN (SELECT geohash FROM (SELECT geohash, fetched_at,
        CASE WHEN starts_with(body, 'renderReverse&&renderReverse(') AND ends_with(body, ')') AND json_valid(substr(body, 30, length(body) - 30))
             THEN coalesce(
                 CASE WHEN json_type(substr(body, 30, length(body) - 30), '$.result.business') = 'VARCHAR'
                      THEN nullif(json_extract_string(substr(body, 30, length(body) - 30), '$.result.business'), '') END,
                 CASE WHEN json_type(substr(body, 30, length(body) - 30), '$.pois[0].tag') = 'VARCHAR'
                      THEN nullif(json_extract_string(substr(body, 30, length(body) - 30), '$.pois[0].tag'), '') END,
                 '')
             ELSE '' END AS business
 FROM geocoder_responses) WHERE business <> ''))
