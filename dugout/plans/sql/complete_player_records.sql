-- A valid record for every player named in players, lineups or the cleaned pitches.
WITH trimmed AS (
    SELECT player_id, team_id, trim(first_name, E' \t\n\x0b\x0c\r') AS first_name, trim(last_name, E' \t\n\x0b\x0c\r') AS last_name,
           trim(position, E' \t\n\x0b\x0c\r') AS position, upper(trim(bats, E' \t\n\x0b\x0c\r')) AS bats,
           upper(trim(throws, E' \t\n\x0b\x0c\r')) AS throws, birth_date, jersey_number
    FROM players
),
valid AS (
    SELECT player_id,
           CASE WHEN team_id IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL) THEN team_id END AS team_id,
           CASE WHEN length(first_name) <= 100 THEN first_name END AS first_name,
           CASE WHEN length(last_name) <= 100 THEN last_name END AS last_name,
           CASE WHEN length(position) <= 5 THEN position END AS position,
           CASE WHEN bats IN ('L', 'R', 'S') THEN bats END AS bats,
           CASE WHEN throws IN ('L', 'R') THEN throws END AS throws,
           birth_date, jersey_number
    FROM trimmed
),
greatest_row AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY team_id DESC NULLS LAST, first_name DESC NULLS LAST,
        last_name DESC NULLS LAST, position DESC NULLS LAST, bats DESC NULLS LAST, throws DESC NULLS LAST,
        birth_date DESC NULLS LAST, jersey_number DESC NULLS LAST) = 1
),
latest_team AS (
    SELECT l.player_id, l.team_id
    FROM lineups l LEFT JOIN (SELECT game_id, max(game_date) AS game_date FROM games GROUP BY game_id) g ON g.game_id = l.game_id
    WHERE l.team_id IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY l.player_id ORDER BY g.game_date DESC NULLS LAST, l.lineup_id DESC NULLS LAST, l.team_id DESC) = 1
),
batted AS (
    SELECT batter_id AS player_id, bool_or(stand = 'L') AS l, bool_or(stand = 'R') AS r FROM clean_pitches GROUP BY batter_id
),
thrown AS (
    SELECT pitcher_id AS player_id, count(*) FILTER (WHERE p_throws = 'L') AS l, count(*) FILTER (WHERE p_throws = 'R') AS r
    FROM clean_pitches GROUP BY pitcher_id
),
ids AS (
    SELECT player_id FROM players UNION SELECT player_id FROM lineups
    UNION SELECT batter_id FROM clean_pitches UNION SELECT pitcher_id FROM clean_pitches
)
SELECT i.player_id, coalesce(t.team_id, v.team_id) AS team_id, v.first_name, v.last_name, v.position,
       coalesce(v.bats, CASE WHEN b.l AND b.r THEN 'S' WHEN b.l THEN 'L' WHEN b.r THEN 'R' END) AS bats,
       coalesce(v.throws, CASE WHEN p.l > p.r THEN 'L' WHEN p.r > 0 THEN 'R' END) AS throws,
       v.birth_date, v.jersey_number
FROM ids i
LEFT JOIN greatest_row v ON v.player_id = i.player_id
LEFT JOIN latest_team t ON t.player_id = i.player_id
LEFT JOIN batted b ON b.player_id = i.player_id
LEFT JOIN thrown p ON p.player_id = i.player_id
WHERE i.player_id IS NOT NULL
