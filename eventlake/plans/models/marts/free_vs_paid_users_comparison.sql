-- Plays per level of the user dimension; a play counts once per user row.
WITH plays AS (
    SELECT userId, count(*) AS plays
    FROM fact_listen_events
    GROUP BY userId
)
SELECT u.level, sum(p.plays) AS user_count
FROM plays AS p
JOIN dim_user AS u
  ON p.userId = u.userId
GROUP BY u.level
