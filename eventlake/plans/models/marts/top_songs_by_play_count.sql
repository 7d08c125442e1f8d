-- Plays with a session per song title, all artists of a title merged.
SELECT song, count(sessionId) AS play_count
FROM fact_listen_events
GROUP BY song
