-- One row per plate appearance.
SELECT * FROM at_bats
