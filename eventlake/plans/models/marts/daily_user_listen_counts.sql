-- Plays per user and day through the time dimension, which is joined on the
-- second: a play counts once per time row of its second. Plays per user and second
-- times the time rows of that second give those counts without the pairs; the
-- calendar parts of a time row are those of its second.
WITH seconds AS (
    SELECT ts_ts, count(*) AS time_rows
    FROM dim_time
    GROUP BY ts_ts
),
plays AS (
    SELECT userId, ts_ts, count(sessionId) AS plays
    FROM fact_listen_events
    GROUP BY userId, ts_ts
),
days AS (
    SELECT
        p.userId,
        p.plays * s.time_rows AS listens,
        date_from_unix_date(CAST(floor(unix_seconds(p.ts_ts) / 86400) AS INT)) AS d
    FROM plays AS p
    JOIN seconds AS s
      ON p.ts_ts = s.ts_ts
)
SELECT
    userId,
    year(d) AS year,
    month(d) AS month,
    day(d) AS day,
    sum(listens) AS listen_count
FROM days
GROUP BY userId, year(d), month(d), day(d)
