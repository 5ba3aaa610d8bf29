-- Business-area text of every stored geocoder answer.
SELECT * FROM (SELECT geohash, fetched_at,
        CASE WHEN starts_with(body, 'renderReverse&&renderReverse(') AND ends_with(body, ')') AND json_valid(substr(body, 30, length(body) - 30))
             THEN coalesce(
                 CASE WHEN json_type(substr(body, 30, length(body) - 30), '$.result.business') = 'VARCHAR'
                      THEN nullif(json_extract_string(substr(body, 30, length(body) - 30), '$.result.business'), '') END,
                 CASE WHEN json_type(substr(body, 30, length(body) - 30), '$.pois[0].tag') = 'VARCHAR'
                      THEN nullif(json_extract_string(substr(body, 30, length(body) - 30), '$.pois[0].tag'), '') END,
                 '')
             ELSE '' END AS business
 FROM geocoder_responses)
