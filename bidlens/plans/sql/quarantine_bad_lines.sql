-- Bad raw lines with the first reason that applies.
SELECT line_id, file_name,
       CASE WHEN v = '' THEN 'empty' WHEN len(f) < 85 THEN 'short' WHEN len(f) > 85 THEN 'long' ELSE 'bad_number' END AS reason,
       CAST(len(f) AS INTEGER) AS field_count
FROM (SELECT line_id, file_name, v, string_split(v, ',') AS f
      FROM (SELECT line_id, file_name, regexp_replace(value, '\r$', '') AS v FROM raw_log_lines))
WHERE v = '' OR len(f) <> 85 OR NOT (f[2] = '' OR (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)) OR NOT (f[3] = '' OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)) OR NOT (f[4] = '' OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)) OR NOT (f[5] = '' OR (regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL)) OR NOT (f[8] = '' OR (regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL)) OR NOT (f[9] = '' OR (regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL)) OR NOT (f[10] = '' OR regexp_full_match(f[10], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')) OR NOT (f[11] = '' OR regexp_full_match(f[11], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')) OR NOT (f[18] = '' OR (regexp_full_match(f[18], '[+-]?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL)) OR NOT (f[21] = '' OR (regexp_full_match(f[21], '[+-]?[0-9]+') AND TRY_CAST(f[21] AS INTEGER) IS NOT NULL)) OR NOT (f[22] = '' OR (regexp_full_match(f[22], '[+-]?[0-9]+') AND TRY_CAST(f[22] AS INTEGER) IS NOT NULL)) OR NOT (f[27] = '' OR (regexp_full_match(f[27], '[+-]?[0-9]+') AND TRY_CAST(f[27] AS INTEGER) IS NOT NULL)) OR NOT (f[29] = '' OR (regexp_full_match(f[29], '[+-]?[0-9]+') AND TRY_CAST(f[29] AS INTEGER) IS NOT NULL)) OR NOT (f[31] = '' OR (regexp_full_match(f[31], '[+-]?[0-9]+') AND TRY_CAST(f[31] AS INTEGER) IS NOT NULL)) OR NOT (f[32] = '' OR (regexp_full_match(f[32], '[+-]?[0-9]+') AND TRY_CAST(f[32] AS INTEGER) IS NOT NULL)) OR NOT (f[33] = '' OR (regexp_full_match(f[33], '[+-]?[0-9]+') AND TRY_CAST(f[33] AS INTEGER) IS NOT NULL)) OR NOT (f[35] = '' OR (regexp_full_match(f[35], '[+-]?[0-9]+') AND TRY_CAST(f[35] AS INTEGER) IS NOT NULL)) OR NOT (f[36] = '' OR (regexp_full_match(f[36], '[+-]?[0-9]+') AND TRY_CAST(f[36] AS INTEGER) IS NOT NULL)) OR NOT (f[37] = '' OR (regexp_full_match(f[37], '[+-]?[0-9]+') AND TRY_CAST(f[37] AS INTEGER) IS NOT NULL)) OR NOT (f[39] = '' OR (regexp_full_match(f[39], '[+-]?[0-9]+') AND TRY_CAST(f[39] AS INTEGER) IS NOT NULL)) OR NOT (f[40] = '' OR (regexp_full_match(f[40], '[+-]?[0-9]+') AND TRY_CAST(f[40] AS INTEGER) IS NOT NULL)) OR NOT (f[41] = '' OR regexp_full_match(f[41], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')) OR NOT (f[42] = '' OR regexp_full_match(f[42], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')) OR NOT (f[43] = '' OR (regexp_full_match(f[43], '[+-]?[0-9]+') AND TRY_CAST(f[43] AS INTEGER) IS NOT NULL)) OR NOT (f[45] = '' OR regexp_full_match(f[45], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')) OR NOT (f[46] = '' OR regexp_full_match(f[46], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')) OR NOT (f[58] = '' OR (regexp_full_match(f[58], '[+-]?[0-9]+') AND TRY_CAST(f[58] AS INTEGER) IS NOT NULL)) OR NOT (f[59] = '' OR regexp_full_match(f[59], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')) OR NOT (f[60] = '' OR (regexp_full_match(f[60], '[+-]?[0-9]+') AND TRY_CAST(f[60] AS INTEGER) IS NOT NULL)) OR NOT (f[61] = '' OR (regexp_full_match(f[61], '[+-]?[0-9]+') AND TRY_CAST(f[61] AS INTEGER) IS NOT NULL)) OR NOT (f[74] = '' OR (regexp_full_match(f[74], '[+-]?[0-9]+') AND TRY_CAST(f[74] AS INTEGER) IS NOT NULL)) OR NOT (f[75] = '' OR regexp_full_match(f[75], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')) OR NOT (f[76] = '' OR regexp_full_match(f[76], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')) OR NOT (f[77] = '' OR regexp_full_match(f[77], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')) OR NOT (f[78] = '' OR regexp_full_match(f[78], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')) OR NOT (f[79] = '' OR regexp_full_match(f[79], ' *[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *')) OR NOT (f[85] = '' OR (regexp_full_match(f[85], '[+-]?[0-9]+') AND TRY_CAST(f[85] AS INTEGER) IS NOT NULL))
