-- Per user, the share of login attempts that succeeded.
SELECT userId, avg(CAST(success AS INT)) AS avg_session_time
FROM fact_auth_events
GROUP BY userId
