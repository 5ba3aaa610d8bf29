-- Keyword tags of every event.
SELECT sessionid, list_sort(CASE WHEN keywords IS NULL THEN ['K未知'] ELSE list_transform(list_filter(list_distinct(string_split(keywords, '|')), lambda w: (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND NOT list_contains(sw.stop, w)), lambda w: 'K' || w) END) AS tags FROM ad_events CROSS JOIN (SELECT list(DISTINCT word) AS stop FROM stop_words) sw
