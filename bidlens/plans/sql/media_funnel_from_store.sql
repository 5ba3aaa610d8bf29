-- Row-rule funnel per app name from raw text lines, names filled from the app-name store.
SELECT coalesce(nullif(r.appname, ''), nullif(s.appname, ''), '未知appName') AS appname,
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
FROM (SELECT f[14] AS appid, f[15] AS appname,
       (CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[9] AS INTEGER), 0) ELSE 0 END) AS requestmode,
       (CASE WHEN regexp_full_match(f[36], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[36] AS INTEGER), 0) ELSE 0 END) AS processnode,
       (CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[5] AS INTEGER), 0) ELSE 0 END) AS adplatformproviderid,
       (CASE WHEN regexp_full_match(f[31], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[31] AS INTEGER), 0) ELSE 0 END) AS iseffective,
       (CASE WHEN regexp_full_match(f[32], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[32] AS INTEGER), 0) ELSE 0 END) AS isbilling,
       (CASE WHEN regexp_full_match(f[40], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[40] AS INTEGER), 0) ELSE 0 END) AS isbid,
       (CASE WHEN regexp_full_match(f[43], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[43] AS INTEGER), 0) ELSE 0 END) AS iswin,
       (CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[3] AS INTEGER), 0) ELSE 0 END) AS adorderid,
       (CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[4] AS INTEGER), 0) ELSE 0 END) AS adcreativeid,
       (CASE WHEN regexp_full_match(f[42], '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([0-9.])[fFdD]$', '\1') AS DOUBLE), 0.0) ELSE 0.0 END) AS winprice,
       (CASE WHEN regexp_full_match(f[76], '[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[\x00-\x20]*') THEN coalesce(TRY_CAST(regexp_replace(regexp_replace(f[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([0-9.])[fFdD]$', '\1') AS DOUBLE), 0.0) ELSE 0.0 END) AS adpayment
 FROM (SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM raw_log_lines)
 WHERE len(f) >= 85 AND f[14] <> '') r LEFT JOIN app_store s ON r.appid = s.appid
GROUP BY 1
