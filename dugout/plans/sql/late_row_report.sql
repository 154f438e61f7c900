-- How late the feed lands, per game date.
WITH r AS (
    SELECT CASE WHEN regexp_full_match(game_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(game_date AS DATE) END AS d,
           landed_at
    FROM pitch_feed
),
x AS (SELECT d, epoch_us(landed_at) - epoch_us(CAST(d AS TIMESTAMP)) AS delay FROM r WHERE d IS NOT NULL)
SELECT d AS game_date, count(*) AS landed_rows,
       count(*) FILTER (WHERE delay > 48 * 3600000000) AS late_rows,
       CAST(floor(max(delay) / 3600000000.0) AS BIGINT) AS max_delay_hours
FROM x GROUP BY d ORDER BY d
