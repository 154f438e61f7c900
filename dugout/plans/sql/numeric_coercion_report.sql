-- Per feed column: non-NULL raw values that cleaning turns into NULL.
WITH kept AS (
    SELECT * FROM pitch_feed WHERE game_pk IS NOT NULL AND batter IS NOT NULL AND pitcher IS NOT NULL
),
u AS (
    SELECT 'release_speed' AS column_name, release_speed AS raw FROM kept WHERE release_speed IS NOT NULL AND TRY_CAST(round(CASE WHEN regexp_full_match(release_speed, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(regexp_replace(release_speed, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 2) AS DECIMAL(5,2)) IS NULL
    UNION ALL
    SELECT 'plate_x' AS column_name, plate_x AS raw FROM kept WHERE plate_x IS NOT NULL AND TRY_CAST(round(CASE WHEN regexp_full_match(plate_x, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(regexp_replace(plate_x, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 3) AS DECIMAL(6,3)) IS NULL
    UNION ALL
    SELECT 'plate_z' AS column_name, plate_z AS raw FROM kept WHERE plate_z IS NOT NULL AND TRY_CAST(round(CASE WHEN regexp_full_match(plate_z, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(regexp_replace(plate_z, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 3) AS DECIMAL(6,3)) IS NULL
    UNION ALL
    SELECT 'launch_speed' AS column_name, launch_speed AS raw FROM kept WHERE launch_speed IS NOT NULL AND TRY_CAST(round(CASE WHEN regexp_full_match(launch_speed, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(regexp_replace(launch_speed, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 2) AS DECIMAL(6,2)) IS NULL
    UNION ALL
    SELECT 'launch_angle' AS column_name, launch_angle AS raw FROM kept WHERE launch_angle IS NOT NULL AND TRY_CAST(round(CASE WHEN regexp_full_match(launch_angle, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(regexp_replace(launch_angle, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 2) AS DECIMAL(6,2)) IS NULL
    UNION ALL
    SELECT 'pitch_number' AS column_name, pitch_number AS raw FROM kept WHERE pitch_number IS NOT NULL AND TRY_CAST(round(CASE WHEN regexp_full_match(pitch_number, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(regexp_replace(pitch_number, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS INTEGER) IS NULL
    UNION ALL
    SELECT 'inning' AS column_name, inning AS raw FROM kept WHERE inning IS NOT NULL AND TRY_CAST(round(CASE WHEN regexp_full_match(inning, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(regexp_replace(inning, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS INTEGER) IS NULL
    UNION ALL
    SELECT 'outs_when_up' AS column_name, outs_when_up AS raw FROM kept WHERE outs_when_up IS NOT NULL AND TRY_CAST(round(CASE WHEN regexp_full_match(outs_when_up, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(regexp_replace(outs_when_up, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS INTEGER) IS NULL
)
SELECT column_name, count(*) AS coerced, count(DISTINCT raw) AS distinct_values
FROM u GROUP BY column_name ORDER BY column_name
