-- Per user, logins on exactly 'free' and 'paid', and the paid share of them.
WITH counts AS (
    SELECT
        userId,
        count_if(level = 'free') AS free_count,
        count_if(level = 'paid') AS paid_count
    FROM fact_auth_events
    GROUP BY userId
)
SELECT
    userId,
    free_count,
    paid_count,
    try_divide(CAST(paid_count AS DOUBLE), CAST(free_count + paid_count AS DOUBLE)) AS conversion_rate
FROM counts
