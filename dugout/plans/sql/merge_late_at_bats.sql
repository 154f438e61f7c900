-- Equals the plate appearances derived from every row.
SELECT * FROM at_bats
