-- One row per distinct place and coordinate pair among logins.
SELECT DISTINCT city, state, zip, lon, lat
FROM bronze_auth_events
WHERE userId IS NOT NULL
