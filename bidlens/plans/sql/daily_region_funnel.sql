-- Funnel per event day, province and city under the sql rules.
SELECT CASE WHEN regexp_matches(requestdate, '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})')
            THEN CAST(try_strptime(replace(substr(requestdate, 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS event_date,
       provincename, cityname,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 3) AS ad_requests,
       count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS bids,
       count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1) AS wins,
       count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
       count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks,
       count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS billed_impressions,
       count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS billed_clicks,
       sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid > 200000 AND adcreativeid > 200000
                THEN winprice / 1000.0 ELSE 0.0 END) AS dsp_spend,
       sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid > 200000 AND adcreativeid > 200000
                THEN adpayment / 1000.0 ELSE 0.0 END) AS dsp_cost
FROM ad_events
GROUP BY ALL
