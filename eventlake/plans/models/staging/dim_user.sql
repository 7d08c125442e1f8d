-- One row per distinct combination of user attributes among logins.
SELECT DISTINCT userId, firstName, lastName, gender, level, registration
FROM bronze_auth_events
WHERE userId IS NOT NULL
