-- The 8-character geohash cell of every event.
SELECT sessionid, geohash FROM (SELECT *, CASE WHEN la IS NOT NULL AND lo IS NOT NULL THEN substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 0) & 31) + 1 AS INTEGER), 1) END AS geohash
 FROM (SELECT *, (((gx >> 0) & 1) << 1) | (((gy >> 0) & 1) << 0) | (((gx >> 1) & 1) << 3) | (((gy >> 1) & 1) << 2) | (((gx >> 2) & 1) << 5) | (((gy >> 2) & 1) << 4) | (((gx >> 3) & 1) << 7) | (((gy >> 3) & 1) << 6) | (((gx >> 4) & 1) << 9) | (((gy >> 4) & 1) << 8) | (((gx >> 5) & 1) << 11) | (((gy >> 5) & 1) << 10) | (((gx >> 6) & 1) << 13) | (((gy >> 6) & 1) << 12) | (((gx >> 7) & 1) << 15) | (((gy >> 7) & 1) << 14) | (((gx >> 8) & 1) << 17) | (((gy >> 8) & 1) << 16) | (((gx >> 9) & 1) << 19) | (((gy >> 9) & 1) << 18) | (((gx >> 10) & 1) << 21) | (((gy >> 10) & 1) << 20) | (((gx >> 11) & 1) << 23) | (((gy >> 11) & 1) << 22) | (((gx >> 12) & 1) << 25) | (((gy >> 12) & 1) << 24) | (((gx >> 13) & 1) << 27) | (((gy >> 13) & 1) << 26) | (((gx >> 14) & 1) << 29) | (((gy >> 14) & 1) << 28) | (((gx >> 15) & 1) << 31) | (((gy >> 15) & 1) << 30) | (((gx >> 16) & 1) << 33) | (((gy >> 16) & 1) << 32) | (((gx >> 17) & 1) << 35) | (((gy >> 17) & 1) << 34) | (((gx >> 18) & 1) << 37) | (((gy >> 18) & 1) << 36) | (((gx >> 19) & 1) << 39) | (((gy >> 19) & 1) << 38) AS code
       FROM (SELECT *, CAST(least(floor((lo + 180.0) / 360.0 * 1048576), 1048575) AS BIGINT) AS gx, CAST(least(floor((la + 90.0) / 180.0 * 1048576), 1048575) AS BIGINT) AS gy
             FROM (SELECT *, CASE WHEN regexp_full_match(lat, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) BETWEEN -90 AND 90 THEN TRY_CAST(regexp_replace(lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS la, CASE WHEN regexp_full_match(long, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(regexp_replace(long, '^\s+|\s+$', '', 'g') AS DOUBLE) BETWEEN -180 AND 180 THEN TRY_CAST(regexp_replace(long, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lo FROM ad_events))))
