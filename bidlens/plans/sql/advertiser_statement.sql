-- Billed traffic, spend, cost and margin per advertiser and day; rows equal in all columns are charged once.
SELECT *, dsp_spend - dsp_cost AS margin FROM (
SELECT advertisersid, CASE WHEN regexp_matches(requestdate, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})')
            THEN CAST(try_strptime(replace(substr(requestdate, 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS event_date,
       count(*) AS event_count, CAST(sum(copies - 1) AS BIGINT) AS repeats_dropped,
       count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS billed_impressions,
       count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS billed_clicks,
       sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid > 200000 AND adcreativeid > 200000
                THEN winprice / 1000.0 ELSE 0.0 END) AS dsp_spend,
       sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid > 200000 AND adcreativeid > 200000
                THEN adpayment / 1000.0 ELSE 0.0 END) AS dsp_cost
FROM (SELECT *, count(*) AS copies FROM ad_events GROUP BY ALL)
GROUP BY ALL)
