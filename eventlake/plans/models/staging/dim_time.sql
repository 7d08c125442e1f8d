-- One row per distinct event millisecond of the three logs, anonymous events
-- included, with UTC calendar parts computed from epoch arithmetic.
WITH event_ms AS (
    SELECT ts FROM bronze_auth_events
    UNION
    SELECT ts FROM bronze_listen_events
    UNION
    SELECT ts FROM bronze_page_view_events
),
seconds AS (
    SELECT
        ts,
        CASE WHEN floor(ts / 1000) BETWEEN -9223372036854 AND 9223372036854
             THEN timestamp_seconds(floor(ts / 1000)) END AS ts_ts
    FROM event_ms
),
days AS (
    SELECT
        ts,
        ts_ts,
        unix_seconds(ts_ts) AS s,
        date_from_unix_date(CAST(floor(unix_seconds(ts_ts) / 86400) AS INT)) AS d
    FROM seconds
)
SELECT
    ts,
    ts_ts,
    year(d) AS year,
    month(d) AS month,
    day(d) AS day,
    CAST(floor(pmod(s, 86400) / 3600) AS INT) AS hour,
    CAST(floor(pmod(s, 3600) / 60) AS INT) AS minute
FROM days
