"""Cohort metrics as plain SQL over a view ``logins(id, login_date, install_date,
revenue)`` holding the valid login records, written the direct way: self-joins
and correlated sums. The Spark jobs compute the same numbers with equi-joins.
"""

COHORT_RETENTION_ARPI_SQL = """
WITH l AS (SELECT id, CAST(install_date AS DATE) AS d, CAST(login_date AS DATE) AS ld,
                  COALESCE(revenue, 0) AS rev FROM logins),
u AS (SELECT DISTINCT id, d FROM l),
f AS (
  SELECT u.id, u.d,
         CASE WHEN EXISTS (SELECT 1 FROM l x WHERE x.id = u.id AND x.ld = u.d + INTERVAL 3 DAY)
              THEN 1 ELSE 0 END AS active,
         (SELECT COALESCE(SUM(x.rev), 0) FROM l x
          WHERE x.id = u.id AND x.ld BETWEEN u.d AND u.d + INTERVAL 7 DAY) AS spend
  FROM u)
SELECT d AS install_date,
       CAST(FLOOR((SUM(active) * 20000 + COUNT(*)) / (2 * COUNT(*))) AS DOUBLE) / 100 AS retention_D3,
       CAST(SUM(spend) AS DOUBLE) / COUNT(*) AS ARPI_D7
FROM f GROUP BY d
"""

COHORT_RETENTION_ARPI_ROWS_SQL = """
WITH l AS (SELECT id, CAST(install_date AS DATE) AS d, CAST(login_date AS DATE) AS ld,
                  COALESCE(revenue, 0) AS rev FROM logins),
j AS (
  SELECT r.id, r.d, CASE WHEN x.id IS NULL THEN 0 ELSE 1 END AS flag,
         (SELECT COALESCE(SUM(y.rev), 0) FROM l y
          WHERE y.id = r.id AND y.ld BETWEEN r.d AND r.d + INTERVAL 7 DAY) AS spend
  FROM l r LEFT JOIN l x ON x.id = r.id AND x.ld = r.d + INTERVAL 3 DAY)
SELECT d AS install_date,
       CAST(FLOOR((SUM(flag) * 20000 + COUNT(*)) / (2 * COUNT(*))) AS DOUBLE) / 100 AS retention_D3,
       CAST(SUM(spend) AS DOUBLE) / COUNT(*) AS ARPI_D7
FROM j GROUP BY d
"""

COHORT_RETENTION_ARPI_NUMERIC_DATES_SQL = """
WITH l AS (SELECT id, CAST(install_date AS DATE) AS d,
                  CAST(strftime(CAST(install_date AS DATE), '%Y%m%d') AS INTEGER) AS dn,
                  CAST(strftime(CAST(login_date AS DATE), '%Y%m%d') AS INTEGER) AS ln,
                  COALESCE(revenue, 0) AS rev FROM logins),
j AS (
  SELECT r.id, r.d, CASE WHEN x.id IS NULL THEN 0 ELSE 1 END AS flag,
         (SELECT COALESCE(SUM(y.rev), 0) FROM l y
          WHERE y.id = r.id AND y.ln BETWEEN r.dn AND r.dn + 7) AS spend
  FROM l r LEFT JOIN l x ON x.id = r.id AND x.ln = r.dn + 3)
SELECT d AS install_date,
       CAST(FLOOR((SUM(flag) * 20000 + COUNT(*)) / (2 * COUNT(*))) AS DOUBLE) / 100 AS retention_D3,
       CAST(SUM(spend) AS DOUBLE) / COUNT(*) AS ARPI_D7
FROM j GROUP BY d
"""

PLAYER_COHORT_FACTS_SQL = """
WITH l AS (SELECT id, CAST(install_date AS DATE) AS d, CAST(login_date AS DATE) AS ld,
                  COALESCE(revenue, 0) AS rev FROM logins),
u AS (SELECT id, d, COUNT(*) AS logins FROM l GROUP BY id, d)
SELECT u.id, u.d AS install_date,
       CASE WHEN EXISTS (SELECT 1 FROM l x WHERE x.id = u.id AND x.ld = u.d + INTERVAL 3 DAY)
            THEN 1 ELSE 0 END AS active_dn,
       CAST((SELECT COALESCE(SUM(x.rev), 0) FROM l x
             WHERE x.id = u.id AND x.ld BETWEEN u.d AND u.d + INTERVAL 7 DAY) AS DECIMAL(38,6)) AS spend_dm,
       u.logins
FROM u
"""

COHORT_RETENTION_CURVE_SQL = """
WITH l AS (SELECT id, CAST(install_date AS DATE) AS d, CAST(login_date AS DATE) AS ld FROM logins),
u AS (SELECT DISTINCT id, d FROM l),
s AS (SELECT d, COUNT(*) AS cohort_players FROM u GROUP BY d),
g AS (SELECT s.d, n.day_n, s.cohort_players FROM s, range(1, 31) n(day_n)),
a AS (SELECT u.d, CAST(x.ld - u.d AS BIGINT) AS day_n, COUNT(DISTINCT u.id) AS active
      FROM u JOIN l x ON x.id = u.id AND x.ld > u.d AND x.ld <= u.d + INTERVAL 30 DAY
      GROUP BY 1, 2)
SELECT g.d AS install_date, CAST(g.day_n AS INTEGER) AS day_n, g.cohort_players,
       COALESCE(a.active, 0) AS active_players,
       CAST(FLOOR((COALESCE(a.active, 0) * 20000 + g.cohort_players) / (2 * g.cohort_players))
            AS DOUBLE) / 100 AS retention
FROM g LEFT JOIN a ON a.d = g.d AND a.day_n = g.day_n
"""

COHORT_ARPI_CURVE_SQL = """
WITH l AS (SELECT id, CAST(install_date AS DATE) AS d, CAST(login_date AS DATE) AS ld,
                  COALESCE(revenue, 0) AS rev FROM logins),
u AS (SELECT DISTINCT id, d FROM l),
s AS (SELECT d, COUNT(*) AS cohort_players FROM u GROUP BY d),
g AS (SELECT s.d, n.day_n, s.cohort_players FROM s, range(0, 31) n(day_n)),
r AS (SELECT g.d, g.day_n, g.cohort_players,
             (SELECT COALESCE(SUM(x.rev), 0) FROM u JOIN l x ON x.id = u.id
              WHERE u.d = g.d AND x.ld BETWEEN u.d AND u.d + CAST(g.day_n AS INTEGER)) AS revenue
      FROM g)
SELECT d AS install_date, CAST(day_n AS INTEGER) AS day_n, cohort_players,
       CAST(revenue AS DECIMAL(38,6)) AS revenue, CAST(revenue AS DOUBLE) / cohort_players AS arpi
FROM r
"""
