-- Mean track duration per ISO week number of the play, without its year.
SELECT
    weekofyear(date_from_unix_date(CAST(floor(unix_seconds(ts_ts) / 86400) AS INT))) AS weekday,
    avg(duration) AS mean_listening_time
FROM fact_listen_events
GROUP BY 1
