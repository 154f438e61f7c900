-- Run expectancy before and after each decision; the moves are written out by hand.
WITH moves(decision, base_state, success_state, scored, failure_state) AS (
    VALUES ('intent_walk', '___', '1__', 0, NULL), ('intent_walk', '1__', '12_', 0, NULL),
           ('intent_walk', '_2_', '12_', 0, NULL), ('intent_walk', '__3', '1_3', 0, NULL),
           ('intent_walk', '12_', '123', 0, NULL), ('intent_walk', '1_3', '123', 0, NULL),
           ('intent_walk', '_23', '123', 0, NULL), ('intent_walk', '123', '123', 1, NULL),
           ('sac_bunt', '1__', '_2_', 0, NULL), ('sac_bunt', '_2_', '__3', 0, NULL),
           ('sac_bunt', '__3', '___', 1, NULL), ('sac_bunt', '12_', '_23', 0, NULL),
           ('sac_bunt', '1_3', '_2_', 1, NULL), ('sac_bunt', '_23', '__3', 1, NULL),
           ('sac_bunt', '123', '_23', 1, NULL),
           ('steal', '1__', '_2_', 0, '___'), ('steal', '_2_', '__3', 0, '___'),
           ('steal', '12_', '1_3', 0, '1__'), ('steal', '1_3', '_23', 0, '__3')
),
d AS (
    SELECT m.*, o.outs, o.outs + CASE WHEN decision = 'sac_bunt' THEN 1 ELSE 0 END AS success_outs
    FROM moves m, (VALUES (0), (1), (2)) o(outs)
    WHERE decision != 'sac_bunt' OR o.outs < 2
),
v AS (
    SELECT d.decision, d.base_state, CAST(d.outs AS BIGINT) AS outs, h.v AS hold,
           s.v + d.scored AS success,
           CASE WHEN d.failure_state IS NULL THEN NULL WHEN d.outs = 2 THEN 0 ELSE f.v END AS failure
    FROM d
    LEFT JOIN state_values h ON h.base_state = d.base_state AND h.outs = d.outs
    LEFT JOIN state_values s ON s.base_state = d.success_state AND s.outs = d.success_outs
    LEFT JOIN state_values f ON f.base_state = d.failure_state AND f.outs = d.outs + 1
)
SELECT decision, base_state, outs, round(hold, 6) AS hold_value, round(success, 6) AS success_value,
       round(failure, 6) AS failure_value, round(success - hold, 6) AS run_change,
       round((hold - failure) / nullif(success - failure, 0), 6) AS break_even
FROM v
