-- One row per landing date.
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS rows_landed,
       count(*) FILTER (WHERE game_pk IS NOT NULL AND batter IS NOT NULL AND pitcher IS NOT NULL) AS rows_loaded,
       count(*) FILTER (WHERE game_pk IS NULL OR batter IS NULL OR pitcher IS NULL) AS rows_rejected,
       count(DISTINCT (game_pk, at_bat_number)) FILTER (
           WHERE game_pk IS NOT NULL AND batter IS NOT NULL AND pitcher IS NOT NULL AND at_bat_number IS NOT NULL) AS plate_appearances
FROM pitch_feed GROUP BY 1
