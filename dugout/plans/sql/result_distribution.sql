-- Plate appearances per mapped result.
SELECT result, count(*) AS plate_appearances FROM at_bats GROUP BY result ORDER BY plate_appearances DESC, result
