-- One row per distinct (song, artist, duration) among plays by known users.
SELECT DISTINCT song, artist, duration
FROM bronze_listen_events
WHERE userId IS NOT NULL
