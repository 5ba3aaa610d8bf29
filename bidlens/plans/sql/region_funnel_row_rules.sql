-- Funnel per province and city under the row rules (NULL numbers count as 0).
SELECT provincename, cityname,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
       CAST(0 AS BIGINT) AS valid_requests,
       CAST(0 AS BIGINT) AS ad_requests,
       count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS bids,
       count(*) FILTER (WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1) AS wins,
       count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
       count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks,
       count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS billed_impressions,
       count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS billed_clicks,
       sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid >= 200000 AND adcreativeid >= 200000
                THEN winprice / 1000.0 ELSE 0.0 END) AS dsp_spend,
       sum(CASE WHEN adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid >= 200000 AND adcreativeid >= 200000
                THEN adpayment / 1000.0 ELSE 0.0 END) AS dsp_cost
FROM (SELECT provincename, cityname,
       coalesce(requestmode, 0) AS requestmode, coalesce(processnode, 0) AS processnode,
       coalesce(adplatformproviderid, 0) AS adplatformproviderid, coalesce(iseffective, 0) AS iseffective,
       coalesce(isbilling, 0) AS isbilling, coalesce(isbid, 0) AS isbid, coalesce(iswin, 0) AS iswin,
       coalesce(adorderid, 0) AS adorderid, coalesce(adcreativeid, 0) AS adcreativeid,
       coalesce(winprice, 0.0) AS winprice, coalesce(adpayment, 0.0) AS adpayment FROM ad_events)
GROUP BY provincename, cityname
