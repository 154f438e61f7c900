-- Row counts of the two loaded fact tables over the whole feed.
SELECT 'pitches' AS table_name, count(*) AS row_count FROM clean_pitches
UNION ALL
SELECT 'at_bats', count(*) FROM at_bats
