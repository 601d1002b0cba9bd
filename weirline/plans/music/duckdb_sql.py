"""The music reports in DuckDB SQL."""

from weirline.functions.duckdb_sql import sql_datetime
from weirline.plans.music.catalogue import MEASURES

TIMED_LISTENS_CTE = (
    f"timed AS (SELECT *, {sql_datetime('listen_time')} AS played_at FROM listens)"
)

GENRE_KPIS = f"""
WITH {TIMED_LISTENS_CTE},
pairs AS (
    SELECT played_at::DATE AS listen_date, track_id, track_genre, duration_ms,
           count(*) OVER (PARTITION BY played_at::DATE) AS day_pairs,
           count(*) OVER (PARTITION BY played_at::DATE, track_genre, track_id) AS track_pairs
    FROM timed LEFT JOIN songs USING (track_id) WHERE played_at IS NOT NULL
)
SELECT listen_date, track_genre, count(*) AS listen_count, count(*) / max(day_pairs) AS popularity_index,
       avg(duration_ms) / 1000 AS average_duration,
       first(track_id ORDER BY track_pairs DESC, track_id) AS most_popular_track_id
FROM pairs WHERE track_genre IS NOT NULL GROUP BY ALL
"""

HOURLY_KPIS = f"""
WITH {TIMED_LISTENS_CTE},
joined AS (
    SELECT played_at::DATE AS listen_date, hour(played_at)::INT AS listen_hour, played_at, user_id, track_id, artists,
           CASE WHEN user_age BETWEEN 1 AND 25 THEN '18-25' WHEN user_age BETWEEN 26 AND 35 THEN '26-35'
                WHEN user_age BETWEEN 36 AND 45 THEN '36-45' WHEN user_age BETWEEN 46 AND 55 THEN '46-55'
                WHEN user_age BETWEEN 56 AND 65 THEN '56-65' WHEN user_age BETWEEN 66 AND 100 THEN '66+' END AS band
    FROM timed JOIN songs USING (track_id) JOIN listeners USING (user_id) WHERE played_at IS NOT NULL
),
counted AS (
    SELECT *, count(artists) OVER (PARTITION BY listen_date, listen_hour, artists) AS artist_rows,
           count(band) OVER (PARTITION BY listen_date, listen_hour, band) AS band_rows
    FROM joined
)
SELECT listen_date, listen_hour, count(DISTINCT user_id) AS unique_listeners,
       nullif(max(artist_rows), 0) AS listen_counts,
       first(artists ORDER BY artist_rows DESC, artists) AS top_artist,
       count(DISTINCT (user_id, played_at)) / count(DISTINCT user_id) AS avg_sessions_per_user,
       count(DISTINCT track_id) / count(*) AS diversity_index,
       first(band ORDER BY band_rows DESC, band) AS most_engaged_age_group
FROM counted GROUP BY ALL
"""

EXACT_TRACK_KPIS = f"""
WITH {TIMED_LISTENS_CTE}
SELECT track_id, played_at::DATE AS report_date, count(*) AS total_listens, count(DISTINCT user_id) AS unique_users,
       sum(epoch(played_at)::BIGINT)::BIGINT AS total_listening_time,
       avg(epoch(played_at)) AS avg_listening_time_per_user
FROM timed WHERE track_id IS NOT NULL GROUP BY ALL
"""

COLUMN_PROFILE = """
WITH declared AS (
    SELECT column_name, (row_number() OVER ())::INT AS position,
           CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'float' WHEN 'BOOLEAN' THEN 'boolean'
                ELSE 'integer' END AS column_kind
    FROM (DESCRIBE songs)
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM songs) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT column_name, position, column_kind,
           count(*) FILTER (cell IS NULL OR (column_kind = 'float' AND cell LIKE '%nan')) AS null_count,
           CASE WHEN column_kind = 'text' THEN count(DISTINCT cell) END AS distinct_values, count(*) AS row_count
    FROM declared JOIN cells USING (column_name) GROUP BY column_name, position, column_kind
)
SELECT *, (sum(null_count) OVER ())::BIGINT AS total_nulls,
       (count(*) FILTER (null_count > 0) OVER ())::INT AS columns_with_nulls
FROM counted
"""

_UNPIVOTED_MEASURES_CTE = f"""cells AS (
    SELECT id, column_name, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM (SELECT id, {", ".join(f"{name}::DOUBLE AS {name}" for name in MEASURES)} FROM songs)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(MEASURES)}))
)"""

COLUMN_SUMMARIES = f"""
WITH {_UNPIVOTED_MEASURES_CTE}
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM cells GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH {_UNPIVOTED_MEASURES_CTE}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pair_count,
       CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b USING (id) GROUP BY 1, 2
"""

LISTENING_HABITS = f"""
WITH {TIMED_LISTENS_CTE},
numbered AS (
    SELECT scope, if(scope = 'user', user_id, NULL) AS listener, track_id,
        row_number() OVER (PARTITION BY scope, listener ORDER BY played_at, user_id, track_id) AS place
    FROM timed, (VALUES ('user'), ('all')) scopes(scope)
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND played_at IS NOT NULL
),
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY scope, listener, track_id ORDER BY place) AS island FROM numbered
),
repeats AS (SELECT scope, listener, track_id, island, min(place) AS start, count(*) AS plays FROM islands GROUP BY ALL),
folded AS (
    SELECT scope, listener AS user_id, sum(plays)::BIGINT AS listen_count, arg_min(track_id, start) AS first_track_id,
        arg_max(track_id, start) AS last_track_id, count(*) - 1 AS track_changes, max(plays) AS longest_repeat
    FROM repeats GROUP BY ALL
)
FROM (SELECT 'all' AS scope) FULL JOIN folded USING (scope)
"""
