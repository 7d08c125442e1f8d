"""DuckDB statements of what the jobs return, as independent checks.

Each constant computes one job's result over the tables registered as views
under their own names (``auth_events``, ``listen_events``, ...). They restate
the semantics in another engine and in the most direct form, such as the
literal many-to-many time join; the jobs never run them.
"""

from __future__ import annotations

# Whole UTC second of an epoch-millisecond ts, as a naive UTC timestamp.
_TS_TS = "make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000)"

_FACT_AUTH = f"""
    SELECT ts, {_TS_TS} AS ts_ts, userId, sessionId, level, success
    FROM auth_events WHERE userId IS NOT NULL"""

_FACT_LISTEN = f"""
    SELECT ts, {_TS_TS} AS ts_ts, userId, sessionId, song, artist, duration, level
    FROM listen_events WHERE userId IS NOT NULL"""

_FACT_PAGE = f"""
    SELECT ts, {_TS_TS} AS ts_ts, userId, sessionId, page, method, status, level
    FROM page_view_events WHERE userId IS NOT NULL"""


def _first_row(columns: str, keys: str, rest: list[str], source: str) -> str:
    order = ", ".join(["ts ASC NULLS LAST"] + [f"{c} ASC NULLS FIRST" for c in rest])
    return f"""
    SELECT {columns} FROM (
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn
        FROM {source} WHERE userId IS NOT NULL
    ) WHERE rn = 1"""


_DIM_USER = _first_row(
    "userId, firstName, lastName, gender, level, registration",
    "userId",
    ["firstName", "lastName", "gender", "level", "registration"],
    "auth_events",
)
_DIM_SONG = _first_row("song, artist, duration", "song, artist", ["duration"], "listen_events")
_DIM_LOCATION = _first_row(
    "city, state, zip, lon, lat", "city, state, zip", ["lon", "lat"], "auth_events"
)


def _time_rows(where: str) -> str:
    return f"""
    SELECT ts, ts_ts,
           CAST(year(ts_ts) AS INT) AS year, CAST(month(ts_ts) AS INT) AS month,
           CAST(day(ts_ts) AS INT) AS day, CAST(hour(ts_ts) AS INT) AS hour,
           CAST(minute(ts_ts) AS INT) AS minute
    FROM (
        SELECT ts, {_TS_TS} AS ts_ts FROM (
            SELECT ts FROM auth_events {where}
            UNION SELECT ts FROM listen_events {where}
            UNION SELECT ts FROM page_view_events {where}
        )
    )"""


_DIM_TIME = _time_rows("WHERE userId IS NOT NULL")
_DIM_TIME_ALL = _time_rows("")

_DIM_USER_DISTINCT = """
    SELECT DISTINCT userId, firstName, lastName, gender, level, registration
    FROM auth_events WHERE userId IS NOT NULL"""
_DIM_SONG_DISTINCT = """
    SELECT DISTINCT song, artist, duration FROM listen_events WHERE userId IS NOT NULL"""
_DIM_LOCATION_DISTINCT = """
    SELECT DISTINCT city, state, zip, lon, lat FROM auth_events WHERE userId IS NOT NULL"""


def _daily_through(time_rows: str) -> str:
    return f"""
    SELECT f.userId, d.year, d.month, d.day, CAST(count(f.sessionId) AS BIGINT) AS listen_count
    FROM ({_FACT_LISTEN}) AS f JOIN ({time_rows}) AS d ON f.ts_ts = d.ts_ts
    GROUP BY f.userId, d.year, d.month, d.day"""


DAILY_USER_LISTEN_COUNTS = _daily_through(_DIM_TIME)
DAILY_USER_LISTEN_COUNTS_ALL = _daily_through(_DIM_TIME_ALL)

DAILY_USER_LISTEN_COUNTS_DIRECT = f"""
    SELECT userId, CAST(year(ts_ts) AS INT) AS year, CAST(month(ts_ts) AS INT) AS month,
           CAST(day(ts_ts) AS INT) AS day, CAST(count(*) AS BIGINT) AS listen_count
    FROM ({_FACT_LISTEN}) GROUP BY ALL"""

WEEKDAY_MEAN_LISTENING_TIME = f"""
    SELECT CAST(week(ts_ts) AS INT) AS weekday, avg(duration) AS mean_listening_time
    FROM ({_FACT_LISTEN}) GROUP BY 1"""

TOP_SONGS_BY_PLAY_COUNT = f"""
    SELECT song, CAST(count(sessionId) AS BIGINT) AS play_count
    FROM ({_FACT_LISTEN}) GROUP BY song"""


def _plays_per_level(users: str) -> str:
    return f"""
    SELECT u.level, CAST(count(*) AS BIGINT) AS user_count
    FROM ({_FACT_LISTEN}) AS f JOIN ({users}) AS u ON f.userId = u.userId
    GROUP BY u.level"""


FREE_VS_PAID_USERS_COMPARISON = _plays_per_level(_DIM_USER)
FREE_VS_PAID_USERS_COMPARISON_DISTINCT = _plays_per_level(_DIM_USER_DISTINCT)

MEAN_SESSION_TIME = f"""
    SELECT userId, avg(CAST(success AS INT)) AS avg_session_time
    FROM ({_FACT_AUTH}) GROUP BY userId"""

CONVERSION_RATES = f"""
    SELECT userId, free_count, paid_count,
           CASE WHEN free_count + paid_count = 0 THEN NULL
                ELSE CAST(paid_count AS DOUBLE) / (free_count + paid_count) END AS conversion_rate
    FROM (
        SELECT userId,
               CAST(count(*) FILTER (WHERE level = 'free') AS BIGINT) AS free_count,
               CAST(count(*) FILTER (WHERE level = 'paid') AS BIGINT) AS paid_count
        FROM ({_FACT_AUTH}) GROUP BY userId
    )"""

EVENT_STATUS_GROUPING = f"""
    SELECT status, CAST(count(sessionId) AS BIGINT) AS event_count
    FROM ({_FACT_PAGE}) GROUP BY status"""

NEW_USER_WEEK1_BEHAVIOR = f"""
    SELECT f.userId, CAST(count(f.sessionId) AS BIGINT) AS new_user_behavior
    FROM ({_FACT_AUTH}) AS f JOIN ({_DIM_USER}) AS u ON f.userId = u.userId
    WHERE (epoch(f.ts_ts) - u.registration) / 86400 <= 7
    GROUP BY f.userId"""


def _counts(tables: dict[str, str]) -> str:
    return "\n    UNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
        for name, sql in tables.items()
    )


_MARTS = {
    "daily_user_listen_counts": DAILY_USER_LISTEN_COUNTS,
    "weekday_mean_listening_time": WEEKDAY_MEAN_LISTENING_TIME,
    "top_songs_by_play_count": TOP_SONGS_BY_PLAY_COUNT,
    "free_vs_paid_users_comparison": FREE_VS_PAID_USERS_COMPARISON,
    "mean_session_time": MEAN_SESSION_TIME,
    "conversion_rates": CONVERSION_RATES,
    "event_status_grouping": EVENT_STATUS_GROUPING,
    "new_user_week1_behavior": NEW_USER_WEEK1_BEHAVIOR,
}
_SILVER = {
    "fact_auth_events": _FACT_AUTH,
    "fact_listen_events": _FACT_LISTEN,
    "fact_page_view_events": _FACT_PAGE,
    "dim_user": _DIM_USER,
    "dim_song": _DIM_SONG,
    "dim_location": _DIM_LOCATION,
    "dim_time": _DIM_TIME,
}

GOLD_REFRESH = _counts(_MARTS)
SILVER_BATCH_REFRESH = _counts(_SILVER)
# Streamed dimensions keep one row per key, so every sink holds as many rows as in batch.
SILVER_STREAM_REFRESH = SILVER_BATCH_REFRESH
SQL_MODELS_REFRESH = _counts(
    {
        "fact_auth_events": _FACT_AUTH,
        "fact_listen_events": _FACT_LISTEN,
        "fact_page_view_events": _FACT_PAGE,
        "dim_user": _DIM_USER_DISTINCT,
        "dim_song": _DIM_SONG_DISTINCT,
        "dim_location": _DIM_LOCATION_DISTINCT,
        "dim_time": _DIM_TIME_ALL,
        "daily_user_listen_counts": DAILY_USER_LISTEN_COUNTS_ALL,
        "weekday_mean_listening_time": WEEKDAY_MEAN_LISTENING_TIME,
        "top_songs_by_play_count": TOP_SONGS_BY_PLAY_COUNT,
        "free_vs_paid_users_comparison": FREE_VS_PAID_USERS_COMPARISON_DISTINCT,
        "mean_session_time": MEAN_SESSION_TIME,
        "conversion_rates": CONVERSION_RATES,
        "event_status_grouping": EVENT_STATUS_GROUPING,
        "new_user_week1_behavior": "SELECT 1 WHERE false",
    }
)
REGISTER_BRONZE_SOURCES = _counts(
    {name: f"SELECT * FROM {name}" for name in ["auth_events", "listen_events", "page_view_events"]}
)

DAILY_LISTENS_SERIES = f"""
    SELECT userId, make_date(year, month, day) AS date, listen_count
    FROM ({DAILY_USER_LISTEN_COUNTS}) ORDER BY userId, date"""

TOP_SONGS = f"""
    SELECT song, play_count FROM ({TOP_SONGS_BY_PLAY_COUNT})
    ORDER BY play_count DESC, song ASC NULLS LAST LIMIT 10"""

LISTENING_TIME_BY_DAY_OF_WEEK = f"""
    SELECT CAST(isodow(ts_ts) AS INT) AS day_of_week, avg(duration) AS mean_listening_time
    FROM ({_FACT_LISTEN}) GROUP BY 1 ORDER BY 1 NULLS LAST"""

SERVE_DAILY_USER_LISTEN_COUNTS = f"""
    SELECT userId, year, CAST(month AS SMALLINT) AS month, CAST(day AS SMALLINT) AS day, listen_count
    FROM ({DAILY_USER_LISTEN_COUNTS})"""

FIRST_WEEK_ACTIVITY = f"""
    SELECT a.userId, CAST(count(*) AS BIGINT) AS first_week_events
    FROM auth_events AS a JOIN ({_DIM_USER}) AS u ON a.userId = u.userId
    WHERE a.ts - u.registration BETWEEN 0 AND 604800000
    GROUP BY a.userId"""

SESSION_DURATION = """
    SELECT userId, CAST(count(*) AS BIGINT) AS sessions, avg(length_ms) / 1000.0 AS mean_session_seconds
    FROM (
        SELECT userId, sessionId, max(ts) - min(ts) AS length_ms
        FROM (
            SELECT userId, sessionId, ts FROM auth_events
            UNION ALL SELECT userId, sessionId, ts FROM listen_events
            UNION ALL SELECT userId, sessionId, ts FROM page_view_events
        )
        WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL
        GROUP BY userId, sessionId
    )
    GROUP BY userId"""

LISTENERS_BY_LEVEL = """
    SELECT level, CAST(count(DISTINCT userId) AS BIGINT) AS listeners
    FROM listen_events WHERE userId IS NOT NULL GROUP BY level"""

UPGRADED_USERS = """
    WITH rows AS (
        SELECT userId, ts, level FROM auth_events
        WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid')
    ),
    first_free AS (SELECT userId, min(ts) AS f FROM rows WHERE level = 'free' GROUP BY userId)
    SELECT r.userId, min(r.ts) AS upgraded_at
    FROM rows AS r JOIN first_free AS ff ON r.userId = ff.userId
    WHERE r.level = 'paid' AND r.ts > ff.f
    GROUP BY r.userId"""

LEVEL_CHANGES = f"""
    SELECT CAST(year(ts_ts) AS INT) AS year, CAST(month(ts_ts) AS INT) AS month, level,
           CAST(count(*) AS BIGINT) AS changes, CAST(count(DISTINCT userId) AS BIGINT) AS users
    FROM (SELECT {_TS_TS} AS ts_ts, level, userId FROM status_change_events WHERE userId IS NOT NULL)
    GROUP BY ALL"""

DAILY_ACTIVE_USERS = f"""
    SELECT CAST(ts_ts AS DATE) AS date, CAST(count(DISTINCT userId) AS BIGINT) AS active_users
    FROM (
        SELECT {_TS_TS} AS ts_ts, userId FROM auth_events WHERE userId IS NOT NULL
        UNION ALL SELECT {_TS_TS}, userId FROM listen_events WHERE userId IS NOT NULL
        UNION ALL SELECT {_TS_TS}, userId FROM page_view_events WHERE userId IS NOT NULL
    )
    GROUP BY 1"""

def _log_quality(name: str) -> str:
    return f"""
    SELECT '{name}' AS log,
           CAST(count(*) AS BIGINT) AS rows,
           CAST(count(*) FILTER (WHERE userId IS NULL) AS BIGINT) AS no_user,
           CAST(count(*) FILTER (WHERE sessionId IS NULL) AS BIGINT) AS no_session,
           CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS no_time,
           CAST(count(*) FILTER (WHERE ts >= 0 AND ts < 31536000000) AS BIGINT) AS ts_in_1970,
           CAST(count(*) FILTER (WHERE level IS NOT NULL AND level NOT IN ('free', 'paid')) AS BIGINT) AS odd_level,
           CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS repeated
    FROM {name}"""


LOG_QUALITY = "\n    UNION ALL ".join(
    _log_quality(n) for n in ["auth_events", "listen_events", "page_view_events", "status_change_events"]
)

HOURLY_LISTENING = f"""
    SELECT CAST(hour(ts_ts) AS INT) AS hour, CAST(count(*) AS BIGINT) AS plays,
           CAST(count(DISTINCT userId) AS BIGINT) AS listeners
    FROM ({_FACT_LISTEN}) GROUP BY 1"""

# Times sent in seconds brought to milliseconds, and levels read whatever their case and spaces.
_MS = "CASE WHEN ts BETWEEN 0 AND 99999999999 THEN ts * 1000 ELSE ts END"
_LEVEL = "CASE WHEN lower(trim(level, ' ')) IN ('free', 'paid') THEN lower(trim(level, ' ')) END"
_FOUR_LOGS = ["auth_events", "listen_events", "page_view_events", "status_change_events"]
_EVENT_DATE = "CAST(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INT) AS DATE)"

BOT_ACCOUNTS = """
    WITH songs AS (
        SELECT userId, song, artist, count(*) AS n FROM listen_events WHERE userId IS NOT NULL GROUP BY ALL
    ), p AS (
        SELECT userId, sum(n) AS plays,
               coalesce(max(n) FILTER (song IS NOT NULL AND artist IS NOT NULL), 0) / sum(n) AS rate
        FROM songs GROUP BY userId
    ), v AS (
        SELECT userId, count(*) AS views FROM page_view_events WHERE userId IS NOT NULL GROUP BY userId
    ), flags AS (
        SELECT userId, CAST(coalesce(plays, 0) AS BIGINT) AS plays, coalesce(views, 0) AS page_views, rate AS repeat_rate,
               coalesce(plays > 500 * (SELECT median(plays) FROM p), false) AS many_plays,
               coalesce(views > 500 * (SELECT median(views) FROM v), false) AS many_page_views,
               coalesce(plays >= (SELECT median(plays) FROM p) AND rate > 5 * (SELECT median(rate) FROM p), false) AS repeats_song
        FROM p FULL JOIN v USING (userId)
    )
    SELECT * FROM flags WHERE many_plays OR many_page_views OR repeats_song"""

PAGE_TRANSITIONS = f"""
    WITH requests AS (
        SELECT DISTINCT * FROM page_view_events
        WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
    ), steps AS (
        SELECT page, lead(page) OVER (
            PARTITION BY userId, sessionId ORDER BY {_MS}, itemInSession NULLS FIRST, page) AS next_page
        FROM requests
    )
    SELECT page, next_page, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
    FROM steps GROUP BY page, next_page"""

SUBSCRIPTION_PERIODS = f"""
    WITH seen AS ({" UNION ALL ".join(f"SELECT userId, {_MS} AS moment, {_LEVEL} AS kind FROM {log}" for log in _FOUR_LOGS)}),
    moments AS (
        SELECT userId, moment, min(kind) AS kind FROM seen
        WHERE userId IS NOT NULL AND moment IS NOT NULL AND kind IS NOT NULL
        GROUP BY userId, moment HAVING count(DISTINCT kind) = 1
    ), steps AS (
        SELECT *, lag(kind) OVER (PARTITION BY userId ORDER BY moment) AS before FROM moments
    )
    SELECT userId, kind AS level, moment AS valid_from, lead(moment) OVER (PARTITION BY userId ORDER BY moment) AS valid_to
    FROM steps WHERE before IS DISTINCT FROM kind"""

WEEKLY_RETENTION = f"""
    WITH seen AS ({" UNION ".join(f"SELECT userId, date_trunc('week', make_timestamp({_MS} * 1000))::DATE AS week FROM {log} WHERE userId IS NOT NULL AND ts IS NOT NULL" for log in _FOUR_LOGS[:3])}),
    cohorts AS (SELECT userId, min(week) AS cohort FROM seen GROUP BY userId),
    sizes AS (SELECT cohort, count(*) AS users FROM cohorts GROUP BY cohort)
    SELECT cohort, CAST((week - cohort) / 7 AS INT) AS weeks_later, count(*) AS active_users, users, count(*) / users AS retention
    FROM seen JOIN cohorts USING (userId) JOIN sizes USING (cohort) GROUP BY cohort, week, users"""


def _cleaned(log: str, **own: str) -> str:
    extra = ", ".join(own.get(c, "NULL") for c in ("song", "artist", "page", "success"))
    return f"""SELECT '{log}', {_MS}, userId, sessionId, itemInSession, {_LEVEL}, {extra}
    FROM (SELECT DISTINCT * FROM {log}) WHERE userId IS NOT NULL AND ts IS NOT NULL"""


CLEAN_ACTIVITY_LOG = " UNION ALL ".join(
    [
        _cleaned("auth_events", success="success"),
        _cleaned("listen_events", song="song", artist="artist"),
        _cleaned("page_view_events", page="page"),
        _cleaned("status_change_events"),
    ]
)

COMPACT_BRONZE_LOGS = " UNION ALL ".join(
    f"SELECT '{log}', {_EVENT_DATE}, count(*) FROM {log} GROUP BY ALL" for log in _FOUR_LOGS
)

RELATED_SONGS = """
    WITH plays AS (
        SELECT DISTINCT userId, sessionId, song, artist FROM listen_events
        WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
    ), sizes AS (SELECT song, artist, count(*) AS n FROM plays GROUP BY song, artist),
    pairs AS (
        SELECT a.song, a.artist, b.song AS related_song, b.artist AS related_artist, count(*) AS shared
        FROM plays a JOIN plays b USING (userId, sessionId)
        WHERE a.song <> b.song OR a.artist <> b.artist GROUP BY ALL
    ), alike AS (
        SELECT p.*, shared / (a.n + b.n - shared) AS similarity
        FROM pairs p JOIN sizes a ON p.song = a.song AND p.artist = a.artist
        JOIN sizes b ON p.related_song = b.song AND p.related_artist = b.artist
    )
    SELECT song, artist, CAST(row_number() OVER (
        PARTITION BY song, artist ORDER BY similarity DESC, shared DESC, related_song, related_artist) AS INT) AS rank,
        related_song, related_artist, shared AS shared_sessions, similarity
    FROM alike QUALIFY rank <= 10"""

RECOMMENDED_SONGS = f"""
    WITH related AS ({RELATED_SONGS}),
    heard AS (SELECT DISTINCT userId, song, artist FROM listen_events WHERE userId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL),
    scored AS (
        SELECT userId, related_song AS song, related_artist AS artist, round(sum(similarity), 9) AS score
        FROM heard JOIN related USING (song, artist) GROUP BY ALL
    )
    SELECT userId, CAST(row_number() OVER (PARTITION BY userId ORDER BY score DESC, song, artist) AS INT) AS rank, song, artist, score
    FROM scored ANTI JOIN heard USING (userId, song, artist) QUALIFY rank <= 10"""

PLAYS_WITH_LEVEL = f"""
    WITH periods AS ({SUBSCRIPTION_PERIODS}),
    plays AS (SELECT {_MS} AS moment, userId, sessionId, song, artist, duration FROM listen_events WHERE userId IS NOT NULL)
    SELECT moment, plays.userId, sessionId, song, artist, duration, level
    FROM plays ASOF LEFT JOIN periods ON plays.userId = periods.userId AND plays.moment >= periods.valid_from"""

SONG_RATINGS = f"""
    WITH plays AS (
        SELECT userId, sessionId, {_MS} AS moment, song, artist FROM (SELECT DISTINCT * FROM listen_events)
        WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY userId, sessionId, moment
            ORDER BY itemInSession DESC NULLS LAST, song DESC NULLS LAST, artist DESC NULLS LAST) = 1
    ), ratings AS (
        SELECT userId, sessionId, {_MS} AS moment, page FROM (SELECT DISTINCT * FROM page_view_events)
        WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL
        AND page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')
    )
    SELECT song, artist, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
        count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
    FROM ratings ASOF LEFT JOIN plays
        ON ratings.userId = plays.userId AND ratings.sessionId = plays.sessionId AND ratings.moment >= plays.moment
    GROUP BY song, artist"""

PEAK_CONCURRENT_PLAYS = f"""
    WITH plays AS (
        SELECT {_MS} AS begins, begins + CAST(floor(duration * 1000) AS BIGINT) AS ends FROM (SELECT DISTINCT * FROM listen_events)
        WHERE ts IS NOT NULL AND duration >= 0.001 AND isfinite(duration)
    ), moments AS (SELECT begins AS moment FROM plays UNION SELECT begins // 86400000 * 86400000 FROM plays),
    running AS (SELECT moment, count(*) AS n FROM moments JOIN plays ON begins <= moment AND moment < ends GROUP BY moment)
    SELECT make_timestamp(moment * 1000)::DATE AS date, n AS peak_plays, moment AS peak_at FROM running
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY n DESC, moment) = 1"""

STREAM_VISITS = f"""
    WITH events AS ({" UNION ALL ".join(f"SELECT userId, {_MS} AS moment, '{log}' AS log FROM (SELECT DISTINCT * FROM {log}) WHERE userId IS NOT NULL AND ts IS NOT NULL" for log in _FOUR_LOGS[:3])}),
    gaps AS (SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY userId ORDER BY moment) > 1800000, true) AS begins FROM events),
    numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY userId ORDER BY moment) AS visit FROM gaps)
    SELECT userId, min(moment) AS started_at, max(moment) AS ended_at, count(*) FILTER (log = 'auth_events') AS logins,
        count(*) FILTER (log = 'listen_events') AS plays, count(*) FILTER (log = 'page_view_events') AS page_views
    FROM numbered GROUP BY userId, visit"""

RECONCILE_PLAY_LOGS = f"""
    WITH events AS (
        SELECT userId, {_MS} // 1000 AS second, 1 AS play FROM (SELECT DISTINCT * FROM listen_events)
        UNION ALL SELECT userId, {_MS} // 1000, 0 FROM (SELECT DISTINCT * FROM page_view_events WHERE page = 'NextSong')
    ), seconds AS (
        SELECT userId, second, sum(play) AS plays, count(*) - sum(play) AS requests FROM events
        WHERE userId IS NOT NULL AND second IS NOT NULL GROUP BY userId, second
    )
    SELECT make_timestamp(second * 1000000)::DATE AS date, sum(least(plays, requests))::BIGINT AS matched,
        sum(greatest(plays - requests, 0))::BIGINT AS plays_only, sum(greatest(requests - plays, 0))::BIGINT AS requests_only
    FROM seconds GROUP BY date"""

FREQUENT_PAGE_PATHS = f"""
    WITH requests AS (
        SELECT userId, sessionId, page, row_number() OVER same AS at_request, lag(page) OVER same AS before
        FROM (SELECT DISTINCT * FROM page_view_events)
        WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
        WINDOW same AS (PARTITION BY userId, sessionId ORDER BY {_MS}, itemInSession NULLS FIRST, page)
    ), sessions AS (
        SELECT userId, sessionId, list(page ORDER BY at_request) AS pages
        FROM requests WHERE before IS DISTINCT FROM page GROUP BY userId, sessionId
    ), starts AS (SELECT *, unnest(range(1, len(pages))) AS begins FROM sessions),
    parts AS (SELECT userId, sessionId, pages, begins, unnest(range(begins + 1, len(pages) + 1)) AS ends FROM starts)
    SELECT pages[begins:ends] AS path, count(DISTINCT (userId, sessionId)) AS sessions FROM parts
    GROUP BY path HAVING sessions * 100 >= (SELECT count(*) FROM sessions)"""

EXPECTED_SQL = {
    "daily_user_listen_counts": DAILY_USER_LISTEN_COUNTS,
    "weekday_mean_listening_time": WEEKDAY_MEAN_LISTENING_TIME,
    "top_songs_by_play_count": TOP_SONGS_BY_PLAY_COUNT,
    "free_vs_paid_users_comparison": FREE_VS_PAID_USERS_COMPARISON,
    "mean_session_time": MEAN_SESSION_TIME,
    "conversion_rates": CONVERSION_RATES,
    "event_status_grouping": EVENT_STATUS_GROUPING,
    "new_user_week1_behavior": NEW_USER_WEEK1_BEHAVIOR,
    "gold_refresh": GOLD_REFRESH,
    "daily_user_listen_counts_direct": DAILY_USER_LISTEN_COUNTS_DIRECT,
    "daily_user_listen_counts_all": DAILY_USER_LISTEN_COUNTS_ALL,
    "free_vs_paid_users_comparison_distinct": FREE_VS_PAID_USERS_COMPARISON_DISTINCT,
    "register_bronze_sources": REGISTER_BRONZE_SOURCES,
    "daily_listens_series": DAILY_LISTENS_SERIES,
    "top_songs": TOP_SONGS,
    "listening_time_by_day_of_week": LISTENING_TIME_BY_DAY_OF_WEEK,
    "serve_daily_user_listen_counts": SERVE_DAILY_USER_LISTEN_COUNTS,
    "first_week_activity": FIRST_WEEK_ACTIVITY,
    "session_duration": SESSION_DURATION,
    "listeners_by_level": LISTENERS_BY_LEVEL,
    "upgraded_users": UPGRADED_USERS,
    "fact_auth_events": _FACT_AUTH,
    "fact_listen_events": _FACT_LISTEN,
    "fact_page_view_events": _FACT_PAGE,
    "dim_user": _DIM_USER,
    "dim_song": _DIM_SONG,
    "dim_location": _DIM_LOCATION,
    "dim_time": _DIM_TIME,
    "silver_batch_refresh": SILVER_BATCH_REFRESH,
    "silver_stream_refresh": SILVER_STREAM_REFRESH,
    "dim_user_distinct": _DIM_USER_DISTINCT,
    "dim_song_distinct": _DIM_SONG_DISTINCT,
    "dim_location_distinct": _DIM_LOCATION_DISTINCT,
    "dim_time_all": _DIM_TIME_ALL,
    "stream_fact_auth_events": _FACT_AUTH,
    "stream_fact_listen_events": _FACT_LISTEN,
    "stream_fact_page_view_events": _FACT_PAGE,
    "stream_dim_time": _DIM_TIME,
    "level_changes": LEVEL_CHANGES,
    "daily_active_users": DAILY_ACTIVE_USERS,
    "log_quality": LOG_QUALITY,
    "hourly_listening": HOURLY_LISTENING,
    "bot_accounts": BOT_ACCOUNTS,
    "page_transitions": PAGE_TRANSITIONS,
    "subscription_periods": SUBSCRIPTION_PERIODS,
    "weekly_retention": WEEKLY_RETENTION,
    "clean_activity_log": CLEAN_ACTIVITY_LOG,
    "compact_bronze_logs": COMPACT_BRONZE_LOGS,
    "serve_gold_marts": GOLD_REFRESH,
    "stream_visits": STREAM_VISITS,
    "reconcile_play_logs": RECONCILE_PLAY_LOGS,
    "frequent_page_paths": FREQUENT_PAGE_PATHS,
    "related_songs": RELATED_SONGS,
    "recommended_songs": RECOMMENDED_SONGS,
    "plays_with_level": PLAYS_WITH_LEVEL,
    "song_ratings": SONG_RATINGS,
    "peak_concurrent_plays": PEAK_CONCURRENT_PLAYS,
}


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL of its result."""
    return dict(EXPECTED_SQL)
