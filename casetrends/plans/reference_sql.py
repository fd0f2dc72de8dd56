"""DuckDB SQL stating what the core jobs return, used to test them.

Each statement runs over the landed tables registered as views under their
own names (``county_reports``, ``state_geo``, ...).  The fragments build on
each other the same way the jobs do: current county rows, then the state
history, then snapshots.
"""

# Current county rows: the latest-landed row per (uid, report_date).
CURRENT_ROWS_CTE = r"""
keyed AS (
  SELECT *, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS report_date
  FROM county_reports
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uid, report_date
            ORDER BY ingested_at DESC, confirmed_daily DESC NULLS LAST,
                     deaths_daily DESC NULLS LAST, state DESC NULLS LAST,
                     population DESC NULLS LAST, confirmed DESC NULLS LAST,
                     deaths DESC NULLS LAST, country_code DESC NULLS LAST,
                     fips DESC NULLS LAST, county DESC NULLS LAST,
                     combined_name DESC NULLS LAST) AS rn
  FROM keyed WHERE uid IS NOT NULL AND report_date IS NOT NULL
), current_rows AS (
  SELECT uid, report_date, country_code, fips, county, state, combined_name, population,
         confirmed, deaths, confirmed_daily, deaths_daily, ingested_at
  FROM ranked WHERE rn = 1
)"""

# State history: current rows summed per (date, state).
HISTORY_CTE = CURRENT_ROWS_CTE + r""", history AS (
  SELECT report_date AS date, state,
         CAST(COALESCE(SUM(population), 0) AS BIGINT) AS population,
         CAST(COALESCE(SUM(confirmed), 0) AS BIGINT) AS confirmed,
         CAST(COALESCE(SUM(deaths), 0) AS BIGINT) AS deaths,
         CAST(COALESCE(SUM(confirmed_daily), 0) AS BIGINT) AS confirmed_daily,
         CAST(COALESCE(SUM(deaths_daily), 0) AS BIGINT) AS deaths_daily
  FROM current_rows WHERE state IS NOT NULL GROUP BY report_date, state
)"""

# The lookup with trimmed keys and exact repeats removed.
LOOKUP_CTE = r"""lookup AS (
  SELECT DISTINCT trim(state) AS state, area FROM state_geo
  WHERE state IS NOT NULL AND trim(state) <> ''
)"""

COUNTY_CURRENT_SQL = f"WITH {CURRENT_ROWS_CTE} SELECT * FROM current_rows"

STATE_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

GEO_LOOKUP_SQL = f"WITH {LOOKUP_CTE} SELECT state, area FROM lookup"

SNAPSHOT_INDICES = r"""
  CASE WHEN population <> 0 THEN CAST(confirmed_daily AS DOUBLE) * 1000 / population END
    AS active_idx,
  CASE WHEN area <> 0 THEN CAST(confirmed_daily AS DOUBLE) * 1000 / area END AS density_idx"""


def state_snapshot_sql(as_of: str = "2021-04-04") -> str:
    """Snapshot as of one date: that date plus the 13 latest history dates before it."""
    return f"""WITH {HISTORY_CTE}, {LOOKUP_CTE},
win_dates AS (
  SELECT date FROM (SELECT DISTINCT date FROM history WHERE date < DATE '{as_of}'
                    ORDER BY date DESC LIMIT 13)
  UNION SELECT DATE '{as_of}'
), totals AS (
  SELECT state, CAST(SUM(confirmed_daily) AS BIGINT) AS confirmed_daily,
         CAST(SUM(deaths_daily) AS BIGINT) AS deaths_daily,
         arg_max(population, date) AS population
  FROM history WHERE date IN (SELECT date FROM win_dates) GROUP BY state
)
SELECT t.state, confirmed_daily, deaths_daily, DATE '{as_of}' AS date, population, area,
{SNAPSHOT_INDICES}
FROM totals t LEFT JOIN lookup g ON t.state = g.state"""


STATE_SNAPSHOT_SQL = state_snapshot_sql()

# Every history date's snapshot: rank the distinct dates, map each to its 14 members.
BACKFILL_CTE = HISTORY_CTE + ", " + LOOKUP_CTE + r""",
ranked_dates AS (
  SELECT date, row_number() OVER (ORDER BY date) AS rk FROM (SELECT DISTINCT date FROM history)
), members AS (
  SELECT s.date AS snap_date, m.date FROM ranked_dates s JOIN ranked_dates m
    ON m.rk BETWEEN s.rk - 13 AND s.rk
), totals AS (
  SELECT m.snap_date AS date, h.state,
         CAST(SUM(h.confirmed_daily) AS BIGINT) AS confirmed_daily,
         CAST(SUM(h.deaths_daily) AS BIGINT) AS deaths_daily,
         arg_max(h.population, h.date) AS population
  FROM history h JOIN members m ON h.date = m.date GROUP BY m.snap_date, h.state
), backfill AS (
  SELECT t.state, confirmed_daily, deaths_daily, t.date, population, area,
""" + SNAPSHOT_INDICES + r"""
  FROM totals t LEFT JOIN lookup g ON t.state = g.state
)"""

SNAPSHOT_BACKFILL_SQL = f"WITH {BACKFILL_CTE} SELECT * FROM backfill"


def _window_dates(source: str, as_of: str, column: str = "date") -> str:
    """The trailing 14-date window ending at ``as_of`` over the distinct dates of ``source``."""
    return f"""(SELECT d FROM (SELECT DISTINCT {column} AS d FROM {source}
                WHERE {column} < DATE '{as_of}' ORDER BY d DESC LIMIT 13)
       UNION SELECT DATE '{as_of}')"""


def county_window_cte(as_of: str = "2021-04-04", base: str = CURRENT_ROWS_CTE) -> str:
    """County window totals as a CTE named ``rated`` (with the county name)."""
    return base + f""", window_totals AS (
  SELECT uid, arg_max_null(state, report_date) AS state,
         arg_max_null(population, report_date) AS population,
         arg_max_null(county, report_date) AS county,
         CAST(COALESCE(SUM(confirmed_daily), 0) AS BIGINT) AS confirmed_daily,
         CAST(COALESCE(SUM(deaths_daily), 0) AS BIGINT) AS deaths_daily
  FROM current_rows WHERE report_date IN {_window_dates('current_rows', as_of, 'report_date')}
  GROUP BY uid
), rated AS (
  SELECT *, CASE WHEN population <> 0
                 THEN CAST(confirmed_daily AS DOUBLE) * 1000 / population END AS active_idx
  FROM window_totals
)"""


COUNTY_WINDOW_TOTALS_SQL = f"""WITH {county_window_cte()}
SELECT uid, state, population, confirmed_daily, deaths_daily, active_idx FROM rated"""

TOP_COUNTIES_BY_RATE_SQL = f"""WITH {county_window_cte()}
SELECT CAST(row_number() OVER (ORDER BY active_idx DESC, uid) AS INTEGER) AS position,
       uid, county, state, population, confirmed_daily, active_idx
FROM rated WHERE active_idx IS NOT NULL ORDER BY active_idx DESC, uid LIMIT 20"""

COUNTY_SHARE_OF_STATE_SQL = f"""WITH {county_window_cte()}, s AS (
  SELECT state, CAST(SUM(confirmed_daily) AS BIGINT) AS state_cases FROM rated
  WHERE state IS NOT NULL GROUP BY state)
SELECT r.uid, r.state, r.confirmed_daily, s.state_cases,
       CASE WHEN s.state_cases <> 0 THEN CAST(r.confirmed_daily AS DOUBLE) / s.state_cases END
         AS share
FROM rated r JOIN s ON r.state = s.state"""

_CALENDAR = """calendar AS (
  SELECT date, row_number() OVER (ORDER BY date) AS rk
  FROM (SELECT DISTINCT report_date AS date FROM current_rows)
), spans AS (
  SELECT uid, MIN(report_date) AS first_date, MAX(report_date) AS last_date,
         COUNT(*) AS dates_reported FROM current_rows GROUP BY uid
)"""

COUNTY_REPORTING_SPAN_SQL = f"""WITH {CURRENT_ROWS_CTE}, {_CALENDAR}
SELECT s.uid, s.first_date, s.last_date, CAST(s.dates_reported AS BIGINT) AS dates_reported,
       CAST((SELECT COUNT(*) FROM calendar c WHERE c.date BETWEEN s.first_date AND s.last_date)
            - s.dates_reported AS BIGINT) AS missing_dates
FROM spans s"""

REPORTING_GAPS_SQL = f"""WITH {CURRENT_ROWS_CTE}, {_CALENDAR}
SELECT s.uid, c.date AS missing_date FROM spans s JOIN calendar c
  ON c.date BETWEEN s.first_date AND s.last_date
WHERE NOT EXISTS (SELECT 1 FROM current_rows r WHERE r.uid = s.uid AND r.report_date = c.date)"""

COUNTY_GAP_FILL_SQL = f"""WITH {CURRENT_ROWS_CTE}, {_CALENDAR}, grid AS (
  SELECT s.uid, c.date AS report_date FROM spans s JOIN calendar c
    ON c.date BETWEEN s.first_date AND s.last_date
)
SELECT g.uid, g.report_date,
       CASE WHEN r.uid IS NOT NULL THEN r.confirmed ELSE
         (SELECT p.confirmed FROM current_rows p WHERE p.uid = g.uid
            AND p.report_date < g.report_date ORDER BY p.report_date DESC LIMIT 1) END
         AS confirmed,
       CASE WHEN r.uid IS NOT NULL THEN r.deaths ELSE
         (SELECT p.deaths FROM current_rows p WHERE p.uid = g.uid
            AND p.report_date < g.report_date ORDER BY p.report_date DESC LIMIT 1) END
         AS deaths,
       CASE WHEN r.uid IS NOT NULL THEN r.confirmed_daily ELSE 0 END AS confirmed_daily,
       CASE WHEN r.uid IS NOT NULL THEN r.deaths_daily ELSE 0 END AS deaths_daily,
       r.uid IS NULL AS imputed
FROM grid g LEFT JOIN current_rows r ON r.uid = g.uid AND r.report_date = g.report_date"""

COUNTY_ZERO_STREAKS_SQL = f"""WITH {CURRENT_ROWS_CTE}, tagged AS (
  SELECT uid, report_date, COALESCE(confirmed_daily = 0, false) AS z,
         SUM(CASE WHEN COALESCE(confirmed_daily = 0, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY uid ORDER BY report_date) AS run
  FROM current_rows
), runs AS (
  SELECT uid, run, COUNT(*) AS streak, MIN(report_date) AS start_date,
         MAX(report_date) AS end_date FROM tagged WHERE z GROUP BY uid, run
), best AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY streak DESC, start_date) AS rn
  FROM runs
)
SELECT u.uid, CAST(COALESCE(b.streak, 0) AS INTEGER) AS streak, b.start_date, b.end_date
FROM (SELECT DISTINCT uid FROM current_rows) u LEFT JOIN best b ON b.uid = u.uid AND b.rn = 1"""

COUNTY_TREND_SLOPES_SQL = f"""WITH {CURRENT_ROWS_CTE}, pts AS (
  SELECT uid, CAST(report_date - DATE '2021-04-04' AS DOUBLE) AS x,
         CAST(confirmed_daily AS DOUBLE) AS y
  FROM current_rows
  WHERE report_date IN {_window_dates('current_rows', '2021-04-04', 'report_date')}
    AND confirmed_daily IS NOT NULL
)
SELECT uid, CAST(COUNT(*) AS INTEGER) AS points, regr_slope(y, x) AS slope FROM pts
GROUP BY uid HAVING COUNT(*) >= 7 AND COUNT(DISTINCT x) >= 2"""

STATE_POPULATION_CHANGES_SQL = f"""WITH {HISTORY_CTE}, p AS (
  SELECT state, date, population,
         lag(date) OVER (PARTITION BY state ORDER BY date) AS prev_date,
         lag(population) OVER (PARTITION BY state ORDER BY date) AS prev_population
  FROM history
)
SELECT state, date, prev_date, prev_population, population FROM p
WHERE prev_date IS NOT NULL AND population <> prev_population"""

CUMULATIVE_CONSISTENCY_SQL = f"""WITH {CURRENT_ROWS_CTE}, p AS (
  SELECT uid, report_date, confirmed, deaths,
         lag(report_date) OVER w AS prev_date,
         lag(confirmed) OVER w + confirmed_daily AS expected_confirmed,
         lag(deaths) OVER w + deaths_daily AS expected_deaths
  FROM current_rows WINDOW w AS (PARTITION BY uid ORDER BY report_date)
)
SELECT uid, report_date, prev_date, confirmed, expected_confirmed, deaths, expected_deaths
FROM p WHERE prev_date IS NOT NULL AND (
  (expected_confirmed IS NOT NULL AND confirmed IS DISTINCT FROM expected_confirmed) OR
  (expected_deaths IS NOT NULL AND deaths IS DISTINCT FROM expected_deaths))"""

NEGATIVE_CORRECTIONS_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT state, COUNT(*) FILTER (WHERE confirmed_daily < 0) AS negative_case_rows,
       CAST(COALESCE(SUM(confirmed_daily) FILTER (WHERE confirmed_daily < 0), 0) AS BIGINT)
         AS negative_cases,
       COUNT(*) FILTER (WHERE deaths_daily < 0) AS negative_death_rows,
       CAST(COALESCE(SUM(deaths_daily) FILTER (WHERE deaths_daily < 0), 0) AS BIGINT)
         AS negative_deaths
FROM current_rows WHERE state IS NOT NULL GROUP BY state"""

DUPLICATE_REPORT_AUDIT_SQL = f"""WITH {CURRENT_ROWS_CTE}, landed AS (
  SELECT * FROM keyed WHERE uid IS NOT NULL AND report_date IS NOT NULL
), per_day AS (
  SELECT report_date, COUNT(*) AS landed_rows FROM landed GROUP BY report_date
), distinct_day AS (
  SELECT report_date, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM landed)
  GROUP BY report_date
), cur AS (
  SELECT report_date, COUNT(*) AS current_rows FROM current_rows GROUP BY report_date
)
SELECT p.report_date, p.landed_rows, d.distinct_rows, c.current_rows,
       p.landed_rows - d.distinct_rows AS exact_repeats,
       d.distinct_rows - c.current_rows AS superseded
FROM per_day p JOIN distinct_day d USING (report_date) JOIN cur c USING (report_date)"""

COUNTY_REVISIONS_SQL = f"""WITH {CURRENT_ROWS_CTE}, landed AS (
  SELECT * FROM keyed WHERE uid IS NOT NULL AND report_date IS NOT NULL
), v AS (
  SELECT uid, report_date,
         COUNT(DISTINCT (confirmed, deaths, confirmed_daily, deaths_daily)) AS versions,
         MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at
  FROM landed GROUP BY uid, report_date
), f AS (
  SELECT uid, report_date, confirmed_daily AS first_confirmed_daily, row_number() OVER (
    PARTITION BY uid, report_date ORDER BY ingested_at, confirmed_daily NULLS FIRST) AS rn
  FROM landed
)
SELECT v.uid, v.report_date, v.versions, v.first_ingested_at, v.last_ingested_at,
       f.first_confirmed_daily, c.confirmed_daily AS current_confirmed_daily
FROM v JOIN f ON f.uid = v.uid AND f.report_date = v.report_date AND f.rn = 1
JOIN current_rows c ON c.uid = v.uid AND c.report_date = v.report_date
WHERE v.versions >= 2"""

LATE_ARRIVALS_SQL = f"""WITH {CURRENT_ROWS_CTE}, d AS (
  SELECT state, (epoch_us(ingested_at) - epoch_us(CAST(report_date + 1 AS TIMESTAMP)))
                / 3600000000.0 AS delay
  FROM current_rows WHERE state IS NOT NULL
)
SELECT state, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay > 48) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE delay > 48) AS DOUBLE) / COUNT(*) AS late_share,
       MAX(delay) AS max_delay_hours
FROM d GROUP BY state"""

DATA_DUMP_DAYS_SQL = f"""WITH {CURRENT_ROWS_CTE}, b AS (
  SELECT uid, report_date, state, confirmed_daily,
         COUNT(confirmed_daily) OVER w AS n, AVG(CAST(confirmed_daily AS DOUBLE)) OVER w
           AS baseline
  FROM current_rows
  WINDOW w AS (PARTITION BY uid ORDER BY report_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT uid, report_date, state, confirmed_daily, baseline FROM b
WHERE n >= 7 AND confirmed_daily >= 50 AND confirmed_daily > 10 * greatest(baseline, 1.0)"""

COUNTY_POPULATION_CONSISTENCY_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT uid, MIN(population) AS min_population, MAX(population) AS max_population,
       COUNT(DISTINCT population) AS "values",
       COUNT(*) FILTER (WHERE population IS NULL) AS null_rows
FROM current_rows GROUP BY uid HAVING COUNT(DISTINCT population) >= 2"""

COUNTY_EXTRACT_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT uid, report_date, country_code, fips, county, state, combined_name, population,
       confirmed, deaths, confirmed_daily, deaths_daily
FROM current_rows WHERE report_date BETWEEN DATE '2021-04-04' AND DATE '2021-04-04'"""

COUNTY_RATE_PERCENTILES_SQL = f"""WITH {county_window_cte()}, r AS (
  SELECT * FROM rated WHERE state IS NOT NULL AND active_idx IS NOT NULL
)
SELECT state, COUNT(*) AS counties,
       quantile_disc(active_idx, 0.5) AS p50, quantile_disc(active_idx, 0.9) AS p90,
       quantile_disc(active_idx, 0.99) AS p99
FROM r GROUP BY state"""

HOTSPOT_COUNTIES_SQL = f"""WITH {county_window_cte(base=HISTORY_CTE)}, s AS (
  SELECT state, CASE WHEN arg_max(population, date) <> 0 THEN
           CAST(SUM(confirmed_daily) AS DOUBLE) * 1000 / arg_max(population, date) END
           AS state_active_idx
  FROM history WHERE date IN {_window_dates('history', '2021-04-04')} GROUP BY state
)
SELECT r.uid, r.state, r.active_idx, s.state_active_idx, r.active_idx / s.state_active_idx
         AS ratio
FROM rated r JOIN s ON r.state = s.state
WHERE r.active_idx IS NOT NULL AND r.confirmed_daily >= 50 AND s.state_active_idx > 0
  AND r.active_idx >= 2 * s.state_active_idx"""

NATIONAL_DAILY_TOTALS_SQL = f"""WITH {HISTORY_CTE}
SELECT date, COUNT(*) AS states, CAST(SUM(population) AS BIGINT) AS population,
       CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths,
       CAST(SUM(confirmed_daily) AS BIGINT) AS confirmed_daily,
       CAST(SUM(deaths_daily) AS BIGINT) AS deaths_daily
FROM history GROUP BY date"""

ROLLING_CTE = HISTORY_CTE + r""", hd AS (
  SELECT date, row_number() OVER (ORDER BY date) AS rk FROM (SELECT DISTINCT date FROM history)
), rolling AS (
  SELECT h.date, h.state, CAST(COUNT(DISTINCT m.date) AS INTEGER) AS days,
         (SELECT CAST(SUM(x.confirmed_daily) AS DOUBLE) FROM history x JOIN hd y ON x.date = y.date
           WHERE x.state = h.state AND y.rk BETWEEN d.rk - 6 AND d.rk)
           / COUNT(DISTINCT m.date) AS avg7_confirmed,
         (SELECT CAST(SUM(x.deaths_daily) AS DOUBLE) FROM history x JOIN hd y ON x.date = y.date
           WHERE x.state = h.state AND y.rk BETWEEN d.rk - 6 AND d.rk)
           / COUNT(DISTINCT m.date) AS avg7_deaths
  FROM history h JOIN hd d ON h.date = d.date JOIN hd m ON m.rk BETWEEN d.rk - 6 AND d.rk
  GROUP BY h.date, h.state, d.rk
)"""

STATE_ROLLING_7DAY_SQL = f"WITH {ROLLING_CTE} SELECT * FROM rolling"

STATE_PEAK_DAY_SQL = f"""WITH {ROLLING_CTE}, r AS (
  SELECT state, date, avg7_confirmed,
         row_number() OVER (PARTITION BY state ORDER BY avg7_confirmed DESC, date) AS rn
  FROM rolling
)
SELECT state, date AS peak_date, avg7_confirmed AS peak_avg7 FROM r WHERE rn = 1"""

WEEKLY_CTE = HISTORY_CTE + r""", weekly AS (
  SELECT state, CAST(date_trunc('week', date) AS DATE) AS week_start,
         COUNT(*) AS dates_reported, CAST(SUM(confirmed_daily) AS BIGINT) AS confirmed_daily,
         CAST(SUM(deaths_daily) AS BIGINT) AS deaths_daily
  FROM history GROUP BY state, date_trunc('week', date)
)"""

STATE_WEEKLY_TOTALS_SQL = f"WITH {WEEKLY_CTE} SELECT * FROM weekly"

STATE_WEEK_OVER_WEEK_SQL = f"""WITH {WEEKLY_CTE}
SELECT w.state, w.week_start, w.confirmed_daily, p.confirmed_daily AS prev_confirmed,
       CASE WHEN p.confirmed_daily <> 0 THEN
         CAST(w.confirmed_daily - p.confirmed_daily AS DOUBLE) * 100 / p.confirmed_daily END
         AS change_pct
FROM weekly w LEFT JOIN weekly p ON p.state = w.state AND p.week_start = w.week_start - 7"""

CASE_FATALITY_BY_STATE_SQL = f"""WITH {HISTORY_CTE}, l AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY date DESC) AS rn FROM history
)
SELECT state, date AS last_date, confirmed, deaths,
       CASE WHEN confirmed > 0 THEN CAST(deaths AS DOUBLE) / confirmed END AS fatality_ratio
FROM l WHERE rn = 1"""

STATE_FIRST_CASE_SQL = f"""WITH {HISTORY_CTE}
SELECT state, MIN(date) AS first_report_date,
       MIN(date) FILTER (WHERE confirmed_daily > 0) AS first_case_date,
       MIN(date) FILTER (WHERE deaths_daily > 0) AS first_death_date
FROM history GROUP BY state"""

STATE_DOUBLING_TIME_SQL = f"""WITH {HISTORY_CTE}, h AS (
  SELECT * FROM history WHERE date <= DATE '2021-04-04'
), l AS (
  SELECT state, arg_max(date, date) AS latest_date, arg_max(confirmed, date) AS confirmed
  FROM h GROUP BY state
), half AS (
  SELECT l.state, MAX(h.date) AS half_date FROM l JOIN h ON h.state = l.state
  WHERE h.confirmed * 2 <= l.confirmed GROUP BY l.state
)
SELECT l.state, l.latest_date, l.confirmed, half.half_date,
       CAST(l.latest_date - half.half_date AS INTEGER) AS doubling_days
FROM l LEFT JOIN half ON half.state = l.state WHERE l.confirmed > 0"""

SNAPSHOT_CHANGES_SQL = f"""WITH {BACKFILL_CTE}, p AS (
  SELECT date, state, confirmed_daily, active_idx, density_idx,
         lag(date) OVER w AS prev_date, lag(confirmed_daily) OVER w AS pc,
         lag(active_idx) OVER w AS pa, lag(density_idx) OVER w AS pd
  FROM backfill WINDOW w AS (PARTITION BY state ORDER BY date)
)
SELECT date, state, prev_date, CAST(confirmed_daily - pc AS BIGINT) AS cases_change,
       active_idx - pa AS active_change, density_idx - pd AS density_change
FROM p WHERE prev_date IS NOT NULL"""

SNAPSHOT_THRESHOLD_CROSSINGS_SQL = f"""WITH {BACKFILL_CTE}, p AS (
  SELECT state, date, active_idx,
         lag(active_idx) OVER (PARTITION BY state ORDER BY date) AS prev
  FROM backfill WHERE active_idx IS NOT NULL
)
SELECT state, date, CASE WHEN active_idx >= 5.0 THEN 'up' ELSE 'down' END AS direction,
       active_idx
FROM p WHERE prev IS NOT NULL AND ((active_idx >= 5.0 AND prev < 5.0)
                                   OR (active_idx < 5.0 AND prev >= 5.0))"""

STATE_RANK_BY_ACTIVE_IDX_SQL = f"""WITH {BACKFILL_CTE}
SELECT date, state, active_idx,
       CAST(rank() OVER (PARTITION BY date ORDER BY active_idx DESC) AS INTEGER) AS rank,
       CAST(COUNT(*) OVER (PARTITION BY date) AS INTEGER) AS states_ranked
FROM backfill WHERE active_idx IS NOT NULL"""

STATE_TOP_DENSITY_SQL = f"""WITH s AS ({STATE_SNAPSHOT_SQL})
SELECT CAST(row_number() OVER (ORDER BY density_idx DESC, state) AS INTEGER) AS position,
       state, density_idx, confirmed_daily, area
FROM s WHERE density_idx IS NOT NULL ORDER BY density_idx DESC, state LIMIT 10"""

FETCH_RETRY_SUMMARY_SQL = r"""
SELECT req_date, page_no, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failures,
       COUNT(*) FILTER (WHERE http_status = 200 AND n_records = 0) AS empties,
       MIN(attempted_at) FILTER (WHERE http_status = 200 AND n_records > 0) AS first_data_at,
       (epoch_us(MIN(attempted_at) FILTER (WHERE http_status = 200 AND n_records > 0))
        - epoch_us(CAST(req_date + 1 AS TIMESTAMP))) / 3600000000.0 AS hours_to_data,
       bool_or(msg_id IS NOT NULL) AS published
FROM fetch_attempts GROUP BY req_date, page_no"""

UNPUBLISHED_PAGES_SQL = r"""WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY req_date, page_no
                               ORDER BY attempted_at DESC, attempt_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY req_date, page_no) AS attempts,
         COUNT(msg_id) OVER (PARTITION BY req_date, page_no) AS published
  FROM fetch_attempts
)
SELECT req_date, page_no, attempts, attempted_at AS last_attempt_at,
       http_status AS last_status, n_records AS last_n_records
FROM r WHERE rn = 1 AND published = 0"""

FETCH_HOURLY_ERROR_RATE_SQL = r"""
SELECT date_trunc('hour', attempted_at) AS hour, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS errors,
       COUNT(*) FILTER (WHERE http_status IS NULL) AS timeouts,
       COUNT(*) FILTER (WHERE http_status = 200 AND n_records = 0) AS empties,
       CAST(COUNT(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS DOUBLE)
         / COUNT(*) AS error_rate
FROM fetch_attempts GROUP BY date_trunc('hour', attempted_at)"""

STATE_COVERAGE_VS_LOOKUP_SQL = f"""WITH {CURRENT_ROWS_CTE}, reporting AS (
  SELECT DISTINCT state FROM current_rows WHERE state IS NOT NULL
), keys AS (SELECT DISTINCT trim(state) AS state FROM state_geo)
SELECT state, 'no_area' AS issue FROM reporting WHERE state NOT IN (SELECT state FROM keys)
UNION SELECT state, 'no_reports' FROM keys WHERE state NOT IN (SELECT state FROM reporting)
UNION SELECT state, 'padded_key' FROM state_geo WHERE trim(state) <> state
UNION SELECT state, 'repeated_row' FROM state_geo GROUP BY state, area HAVING COUNT(*) > 1
UNION SELECT state, 'conflicting_area' FROM (SELECT DISTINCT trim(state) AS state, area
                                            FROM state_geo) GROUP BY state HAVING COUNT(*) > 1"""

COUNTY_RECORD_QUARANTINE_SQL = r"""WITH r AS (
  SELECT *, list_filter([
    CASE WHEN uid IS NULL THEN 'no_uid' END,
    CASE WHEN date IS NULL OR NOT regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR TRY_CAST(substr(date, 1, 10) AS DATE) IS NULL THEN 'bad_date' END,
    CASE WHEN state IS NULL OR trim(state) = '' THEN 'no_state' END,
    CASE WHEN confirmed_daily IS NULL OR deaths_daily IS NULL THEN 'no_daily' END,
    CASE WHEN confirmed < 0 OR deaths < 0 THEN 'negative_cumulative' END], lambda x: x IS NOT NULL)
    AS reasons
  FROM county_reports
)
SELECT * FROM r WHERE len(reasons) > 0"""

# Logged messages of the streamed dates and stream messages without a partner within 24 hours.
PUBLISH_MATCHING_SQL = """
WITH a AS (SELECT * FROM fetch_attempts WHERE msg_id IS NOT NULL AND req_date >= DATE '2021-04-05'),
     m AS (SELECT msg_id, any_value(req_date) AS req_date, any_value(page_no) AS page_no,
                  any_value(published_at) AS published_at FROM feed_messages GROUP BY msg_id)
SELECT 'undelivered' AS issue, attempt_id, msg_id, req_date, page_no, attempted_at AS at
FROM a WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.msg_id = a.msg_id
    AND m.published_at BETWEEN a.attempted_at - INTERVAL 24 HOUR AND a.attempted_at + INTERVAL 24 HOUR)
UNION ALL
SELECT 'unlogged', NULL, msg_id, req_date, page_no, published_at
FROM m WHERE NOT EXISTS (SELECT 1 FROM a WHERE m.msg_id = a.msg_id
    AND m.published_at BETWEEN a.attempted_at - INTERVAL 24 HOUR AND a.attempted_at + INTERVAL 24 HOUR)
"""

MONTHLY_TOTALS_SQL = f"""
WITH {CURRENT_ROWS_CTE}, m AS (
  SELECT state, CAST(date_trunc('month', report_date) AS DATE) AS month, uid, confirmed_daily, deaths_daily
  FROM current_rows WHERE state IS NOT NULL)
SELECT CASE GROUPING(state, month) WHEN 0 THEN 'state_month' WHEN 1 THEN 'state' WHEN 2 THEN 'month' ELSE 'all' END AS level,
       state, month, count(DISTINCT uid) AS counties,
       CAST(coalesce(sum(confirmed_daily), 0) AS BIGINT) AS confirmed_daily,
       CAST(coalesce(sum(deaths_daily), 0) AS BIGINT) AS deaths_daily
FROM m GROUP BY GROUPING SETS ((state, month), (state), (month), ())
"""

CASE_ALLOCATION_SQL = f"""
WITH {CURRENT_ROWS_CTE}, r AS (
  SELECT *, coalesce(population > 0, false) AS placed FROM current_rows WHERE state IS NOT NULL),
loose AS (
  SELECT report_date, state, sum(population) FILTER (placed) AS residents,
         coalesce(sum(confirmed_daily) FILTER (NOT placed), 0) AS c, coalesce(sum(deaths_daily) FILTER (NOT placed), 0) AS d
  FROM r GROUP BY ALL)
SELECT uid, report_date, state, population,
       coalesce(confirmed_daily, 0) + CAST(c AS DOUBLE) * population / residents AS confirmed_allocated,
       coalesce(deaths_daily, 0) + CAST(d AS DOUBLE) * population / residents AS deaths_allocated
FROM r JOIN loose USING (report_date, state) WHERE placed
"""

# Exact numbers, which the stored summaries estimate.
ACTIVE_COUNTIES_SQL = f"""
WITH {CURRENT_ROWS_CTE}, dates AS (SELECT DISTINCT report_date FROM current_rows),
spans AS (SELECT report_date, days FROM dates, (VALUES (7), (28), (90)) AS s(days)),
active AS (SELECT report_date AS day, uid FROM current_rows WHERE confirmed_daily > 0)
SELECT s.report_date, s.days, count(DISTINCT a.uid) AS counties
FROM spans s LEFT JOIN active a ON a.day > s.report_date - s.days AND a.day <= s.report_date GROUP BY ALL
"""

FEED_OUTAGES_SQL = """
WITH a AS (SELECT *, coalesce(http_status = 200 AND n_records > 0, false) AS got FROM fetch_attempts),
b AS (SELECT *, count(*) FILTER (got) OVER w AS island, lag(attempted_at) OVER w AS before,
             min(attempted_at) FILTER (got) OVER (ORDER BY attempted_at, attempt_id
                                                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_data
      FROM a WINDOW w AS (ORDER BY attempted_at, attempt_id)),
c AS (SELECT *, sum(CASE WHEN attempted_at - before > INTERVAL 2 HOUR THEN 1 ELSE 0 END)
                OVER (ORDER BY attempted_at, attempt_id) AS pauses FROM b)
SELECT min(attempted_at) AS started_at, max(attempted_at) AS last_failed_at, min(next_data) AS recovered_at,
       count(*) AS requests, count(DISTINCT (req_date, page_no)) AS pages,
       count(*) FILTER (http_status = 200 AND n_records = 0) AS empties
FROM c WHERE NOT got GROUP BY island, pauses
HAVING max(attempted_at) - min(attempted_at) >= INTERVAL 1 HOUR
"""
