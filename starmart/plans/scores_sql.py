"""Plain-SQL statements (DuckDB dialect) of what the score jobs return, for checking them."""

from __future__ import annotations

CLASSIFIED_SUBMISSIONS = r"""
WITH p AS (
  SELECT seq, ts, users_id, game, raw_point,
         regexp_extract(raw_point, '^[ \t\n\r]*([+-]?)([0-9]+)', 1) AS sgn,
         regexp_extract(raw_point, '^[ \t\n\r]*([+-]?)([0-9]+)', 2) AS d
  FROM score_submissions
), q AS (
  SELECT *, CASE WHEN d IS NULL OR d = '' THEN NULL
                 WHEN ltrim(d, '0') = '' THEN '0' ELSE ltrim(d, '0') END AS sig
  FROM p
), r AS (
  SELECT *,
         CASE WHEN sig IS NULL OR length(sig) > 10 THEN NULL
              ELSE (CASE WHEN sgn = '-' THEN -1 ELSE 1 END) * CAST(sig AS BIGINT) END AS v
  FROM q
), s AS (
  SELECT *, sig IS NOT NULL AND (length(sig) > 10 OR v < -2147483648 OR v > 2147483647) AS out
  FROM r
)
SELECT seq, ts, users_id, game, raw_point, CASE WHEN NOT out THEN CAST(v AS INTEGER) END AS point,
       CASE WHEN (v IS NULL AND NOT out) OR v = 0 OR users_id IS NULL OR users_id = 0 THEN 'dropped'
            WHEN out THEN 'out_of_range'
            WHEN NOT EXISTS (SELECT 1 FROM players pl WHERE pl.id = s.users_id) THEN 'unknown_player'
            ELSE 'accepted' END AS status
FROM s
"""

SCORE_INGEST = f"""
SELECT seq AS id, users_id, game, point, ts AS created_at
FROM ({CLASSIFIED_SUBMISSIONS}) WHERE status = 'accepted'
"""

SCORE_INGEST_REJECTS = f"""
SELECT seq, users_id, game, raw_point, status AS reason
FROM ({CLASSIFIED_SUBMISSIONS}) WHERE status IN ('out_of_range', 'unknown_player')
"""

PERSONAL_BEST = f"""
WITH s AS ({SCORE_INGEST}),
b AS (SELECT game, users_id, max(point) AS point FROM s GROUP BY game, users_id),
f AS (SELECT b.game, b.users_id, b.point, min(s.id) AS seq
      FROM b JOIN s ON s.game = b.game AND s.users_id = b.users_id AND s.point = b.point
      GROUP BY b.game, b.users_id, b.point)
SELECT f.game, f.users_id, pl.username, pl.player_name, f.point, f.seq, s.created_at AS achieved_at
FROM f JOIN s ON s.id = f.seq JOIN players pl ON pl.id = f.users_id
"""

GLOBAL_BEST = f"""
SELECT g.game, CAST(coalesce(max(s.point), 0) AS INTEGER) AS best
FROM (VALUES ('pushup'), ('button'), ('bubble')) g(game)
LEFT JOIN ({SCORE_INGEST}) s ON s.game = g.game
GROUP BY g.game
"""

LEADERBOARD = f"""
WITH b AS (SELECT game, users_id, max(point) AS best FROM ({SCORE_INGEST}) GROUP BY game, users_id),
r AS (SELECT b.game, pl.player_name, b.best,
             row_number() OVER (PARTITION BY b.game ORDER BY b.best DESC, pl.player_name ASC,
                                b.users_id ASC) AS position
      FROM b JOIN players pl ON pl.id = b.users_id)
SELECT game, CAST(position AS INTEGER) AS position, player_name, CAST(best AS INTEGER) AS best
FROM r WHERE position <= 5
"""

PLAYER_SCORECARD = f"""
WITH b AS (SELECT users_id, game, max(point) AS best FROM ({SCORE_INGEST}) GROUP BY users_id, game)
SELECT pl.id AS users_id, upper(substr(pl.player_name, 1, 1)) || substr(pl.player_name, 2) AS display_name,
       CAST(coalesce(max(b.best) FILTER (WHERE b.game = 'pushup'), 0) AS INTEGER) AS pushup,
       CAST(coalesce(max(b.best) FILTER (WHERE b.game = 'button'), 0) AS INTEGER) AS button,
       CAST(coalesce(max(b.best) FILTER (WHERE b.game = 'bubble'), 0) AS INTEGER) AS bubble
FROM players pl LEFT JOIN b ON b.users_id = pl.id
GROUP BY pl.id, pl.player_name
"""
