-- One row per login attempt by a known user, with its whole UTC second
-- (NULL when ts is NULL or outside the timestamp range).
SELECT
    ts,
    CASE WHEN floor(ts / 1000) BETWEEN -9223372036854 AND 9223372036854
         THEN timestamp_seconds(floor(ts / 1000)) END AS ts_ts,
    userId, sessionId, level, success
FROM bronze_auth_events
WHERE userId IS NOT NULL
