"""The A/B summary statistics as plain SQL over a view named ``ab_players``.

DuckDB's ``quantile_cont`` interpolates linearly between order statistics, the
same rule the Spark job implements without gathering a column into one task.
"""

TABLE_SHAPE_SQL = "SELECT COUNT(*) AS rows, CAST(6 AS BIGINT) AS columns FROM ab_players"

PROFILE_DESCRIBE_SQL = """
WITH l AS (
  SELECT 'spins' AS metric, CAST(spins AS DOUBLE) AS v FROM ab_players
  UNION ALL SELECT 'mean_wager', mean_wager FROM ab_players
  UNION ALL SELECT 'spend', spend FROM ab_players)
SELECT metric, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50,
       QUANTILE_CONT(v, 0.75) AS p75, MAX(v) AS max
FROM l GROUP BY metric
"""

UNIQUE_PLAYERS_SQL = """
SELECT CAST(NULL AS VARCHAR) AS group_name, COUNT(*) AS rows, COUNT(DISTINCT player_id) AS unique_players
FROM ab_players
UNION ALL
SELECT group_name, COUNT(*), COUNT(DISTINCT player_id) FROM ab_players
WHERE group_name IS NOT NULL GROUP BY group_name
"""

PLAYERS_IN_BOTH_GROUPS_SQL = """
SELECT player_id, COUNT(DISTINCT group_name) AS groups, COUNT(*) AS rows
FROM ab_players GROUP BY player_id HAVING COUNT(*) > 1
"""

GROUP_TOTALS_SQL = """
SELECT group_name, CAST(COALESCE(SUM(spins), 0) AS BIGINT) AS spins,
       COALESCE(SUM(mean_wager), 0) AS mean_wager, COALESCE(SUM(spend), 0) AS spend
FROM ab_players WHERE group_name IS NOT NULL GROUP BY group_name
"""

GROUP_MEANS_SQL = """
SELECT group_name, AVG(spins) AS spins, AVG(mean_wager) AS mean_wager, AVG(spend) AS spend
FROM ab_players WHERE group_name IS NOT NULL GROUP BY group_name
"""

SEGMENT_TOTALS_SQL = """
SELECT group_name, preferred_game, CAST(COALESCE(SUM(spins), 0) AS BIGINT) AS spins,
       COALESCE(SUM(mean_wager), 0) AS mean_wager, COALESCE(SUM(spend), 0) AS spend
FROM ab_players WHERE group_name IS NOT NULL AND preferred_game IS NOT NULL
GROUP BY group_name, preferred_game
"""

SEGMENT_MEANS_SQL = """
SELECT group_name, preferred_game, AVG(spins) AS spins, AVG(mean_wager) AS mean_wager,
       AVG(spend) AS spend
FROM ab_players WHERE group_name IS NOT NULL AND preferred_game IS NOT NULL
GROUP BY group_name, preferred_game
"""

PREVIEW_SQL = """
SELECT * FROM ab_players
ORDER BY player_id NULLS FIRST, group_name NULLS FIRST, spins NULLS FIRST,
         mean_wager NULLS FIRST, preferred_game NULLS FIRST, spend NULLS FIRST
LIMIT 5
"""
