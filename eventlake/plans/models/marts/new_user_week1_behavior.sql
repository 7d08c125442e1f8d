-- Logins in the "first week": the event time is taken as text and cast to a
-- number, which gives NULL, so no login reaches the join and the mart is empty.
WITH logins AS (
    SELECT userId, sessionId, try_cast(CAST(ts_ts AS STRING) AS BIGINT) AS seconds
    FROM fact_auth_events
)
SELECT l.userId, count(l.sessionId) AS new_user_behavior
FROM (SELECT * FROM logins WHERE seconds IS NOT NULL) AS l
JOIN dim_user AS u
  ON l.userId = u.userId
WHERE (l.seconds - u.registration) / 86400 <= 7
GROUP BY l.userId
