"""Reference SQL (DuckDB dialect) for the standing reports, used to test them.

Each ``<REPORT>_SQL`` constant states, over the raw tables registered as views under
their own names, what the report of the same name returns. They share one prelude of
common table expressions: normalised actions, then per window (``m`` for the month,
``d`` for the two sampling days) the in-range actions, session profiles, sessions
with users, the aged 10-50 cohort and its actions.
"""

from __future__ import annotations


def _id_list(column: str) -> str:
    return (
        f"CASE WHEN {column} IS NULL THEN NULL ELSE list_filter(list_transform(list_filter("
        f"list_transform(string_split({column}, ','), lambda e: trim(e)), "
        f"lambda e: regexp_full_match(e, '[+-]?[0-9]+')), lambda e: TRY_CAST(e AS BIGINT)), "
        f"lambda e: e IS NOT NULL) END"
    )


_TIME_OK = (
    "coalesce(regexp_full_match(action_time, '\\d{4}-\\d{2}-\\d{2} \\d{1,2}:\\d{2}:\\d{2}') "
    "AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)"
)
_SESSION_OK = "(session_id IS NOT NULL AND session_id <> '')"

_NORM = f"""norm AS (
  SELECT CAST(date AS DATE) AS date, user_id, session_id, page_id,
         CAST(try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS action_time,
         search_keyword, click_category_id, click_product_id,
         {_id_list('order_category_ids')} AS order_category_ids,
         {_id_list('order_product_ids')} AS order_product_ids,
         {_id_list('pay_category_ids')} AS pay_category_ids,
         {_id_list('pay_product_ids')} AS pay_product_ids,
         city_id
  FROM user_visit_action
  WHERE {_SESSION_OK} AND {_TIME_OK}
)"""


def _window_chain(p: str, start: str, end: str) -> str:
    return f"""{p}_actions AS (
  SELECT * FROM norm WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
),
{p}_sessions AS (
  SELECT session_id, min(user_id) AS user_id,
         min(action_time) AS start_time, max(action_time) AS end_time,
         CAST(date_diff('second', min(action_time), max(action_time)) AS BIGINT) AS visit_length,
         CAST(count(*) AS BIGINT) AS step_length,
         coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))),
                  CAST([] AS VARCHAR[])) AS search_keywords,
         coalesce(list_sort(list_distinct(list(click_category_id))), CAST([] AS BIGINT[])) AS click_category_ids
  FROM {p}_actions GROUP BY session_id
),
{p}_swu AS (
  SELECT s.session_id, s.user_id, s.start_time, s.end_time, s.visit_length, s.step_length,
         s.search_keywords, s.click_category_ids, u.age, u.professional, u.city, u.sex
  FROM {p}_sessions s JOIN user_info u ON s.user_id = u.user_id
),
{p}_cohort AS (
  SELECT * FROM {p}_swu WHERE age BETWEEN 10 AND 50
),
{p}_cohort_actions AS (
  SELECT * FROM {p}_actions WHERE session_id IN (SELECT session_id FROM {p}_cohort)
)"""


_CATEGORIES = """events AS (
  SELECT session_id, click_category_id AS category_id, 'click' AS kind
  FROM m_cohort_actions WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT session_id, unnest(order_category_ids) AS category_id, 'order' AS kind FROM m_cohort_actions
  UNION ALL
  SELECT session_id, unnest(pay_category_ids) AS category_id, 'pay' AS kind FROM m_cohort_actions
),
counts AS (
  SELECT category_id,
         CAST(count_if(kind = 'click') AS BIGINT) AS click_count,
         CAST(count_if(kind = 'order') AS BIGINT) AS order_count,
         CAST(count_if(kind = 'pay') AS BIGINT) AS pay_count
  FROM events GROUP BY category_id
),
ranking AS (
  SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)
              AS INTEGER) AS rank, category_id, click_count, order_count, pay_count
  FROM counts
),
top10 AS (
  SELECT * FROM ranking WHERE rank <= 10
),
session_clicks AS (
  SELECT click_category_id AS category_id, session_id, CAST(count(*) AS BIGINT) AS click_count
  FROM m_cohort_actions WHERE click_category_id IS NOT NULL GROUP BY 1, 2
),
top_clicks AS (
  SELECT * FROM session_clicks WHERE category_id IN (SELECT category_id FROM top10)
),
top_sessions AS (
  SELECT category_id, rank, session_id, click_count FROM (
    SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id
                                ORDER BY click_count DESC, session_id) AS INTEGER) AS rank,
           session_id, click_count
    FROM top_clicks) WHERE rank <= 5
)"""

_SAMPLING = """per_hour AS (
  SELECT CAST(start_time AS DATE) AS start_date, CAST(hour(start_time) AS INTEGER) AS start_hour,
         CAST(count(*) AS BIGINT) AS session_count
  FROM d_cohort GROUP BY 1, 2
),
quota AS (
  SELECT start_date, start_hour, n_hour, n_day, per_day,
         CAST(least(n_hour, (n_hour * per_day) // n_day) AS BIGINT) AS quota
  FROM (
    SELECT start_date, start_hour, session_count AS n_hour,
           CAST(sum(session_count) OVER (PARTITION BY start_date) AS BIGINT) AS n_day,
           CAST(100 // (SELECT count(DISTINCT start_date) FROM per_hour) AS BIGINT) AS per_day
    FROM per_hour)
),
sample AS (
  SELECT session_id, start_date, start_hour, start_time, search_keywords, click_category_ids FROM (
    SELECT c.*, q.quota,
           row_number() OVER (PARTITION BY q.start_date, q.start_hour
                              ORDER BY md5('42:' || c.session_id), c.session_id) AS draw
    FROM (SELECT *, CAST(start_time AS DATE) AS start_date, CAST(hour(start_time) AS INTEGER) AS start_hour
          FROM d_cohort) c
    JOIN quota q USING (start_date, start_hour))
  WHERE draw <= quota
)"""

_PAGES = """transitions AS (
  SELECT * FROM (
    SELECT session_id,
           CAST(row_number() OVER w AS INTEGER) AS seq,
           lag(page_id) OVER w AS from_page, page_id AS to_page, action_time AS to_time
    FROM m_actions WHERE page_id IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id))
  WHERE seq > 1
),
pairs AS (
  SELECT * FROM (VALUES (1, '1_2', 1, 2), (2, '2_3', 2, 3), (3, '3_4', 3, 4), (4, '4_5', 4, 5))
         AS p(step, split, from_page, to_page)
),
matches AS (
  SELECT t.session_id, t.seq, t.from_page, t.to_page, p.split
  FROM transitions t JOIN pairs p ON t.from_page = p.from_page AND t.to_page = p.to_page
),
split_counts AS (
  SELECT CAST(p.step AS INTEGER) AS step, p.split, CAST(p.from_page AS BIGINT) AS from_page,
         CAST(p.to_page AS BIGINT) AS to_page,
         CAST((SELECT count(*) FROM matches x WHERE x.from_page = p.from_page AND x.to_page = p.to_page)
              AS BIGINT) AS match_count
  FROM pairs p
),
page_counts AS (
  SELECT page_id, CAST(count(*) AS BIGINT) AS action_count FROM m_actions
  WHERE page_id IS NOT NULL GROUP BY page_id
),
rates AS (
  SELECT s.*, CAST(coalesce(c.action_count, 0) AS BIGINT) AS from_page_actions,
         CASE WHEN coalesce(c.action_count, 0) > 0 THEN
           CAST((200 * s.match_count + c.action_count) // (2 * c.action_count) AS DOUBLE) / 100 END
           AS convert_rate
  FROM split_counts s LEFT JOIN page_counts c ON c.page_id = s.from_page
)"""

PRELUDE = "WITH " + ",\n".join(
    [
        _NORM,
        _window_chain("m", "2026-11-01", "2026-11-30"),
        _window_chain("d", "2026-11-02", "2026-11-03"),
        _window_chain("a", "0001-01-01", "9999-12-31"),
        _CATEGORIES,
        _SAMPLING,
        _PAGES,
    ]
) + "\n"


def _ratio(n: str, t: str = "session_count") -> str:
    return f"CASE WHEN {t} > 0 THEN CAST((200 * {n} + {t}) // (2 * {t}) AS DOUBLE) / 100 END"


_VISIT = [("1s_3s", 1, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 30), ("30s_60s", 31, 60),
          ("1m_3m", 61, 180), ("3m_10m", 181, 600), ("10m_30m", 601, 1800), ("30m", 1801, None)]
_STEP = [("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30), ("30_60", 31, 60), ("60", 61, None)]


def _in(col: str, lo: int, hi: int | None) -> str:
    return f"{col} >= {lo}" if hi is None else f"{col} BETWEEN {lo} AND {hi}"


def _histogram(col: str, buckets, lo_name: str, hi_name: str) -> str:
    rows = ", ".join(f"('{b}', {lo}, {'NULL' if hi is None else hi}, {i})" for i, (b, lo, hi) in enumerate(buckets))
    return (
        PRELUDE
        + f"""SELECT b.bucket, CAST(b.lo AS BIGINT) AS {lo_name}, CAST(b.hi AS BIGINT) AS {hi_name},
       CAST(count(c.session_id) AS BIGINT) AS session_count
FROM (VALUES {rows}) AS b(bucket, lo, hi, ord)
LEFT JOIN m_cohort c ON c.{col} >= b.lo AND (b.hi IS NULL OR c.{col} <= b.hi)
GROUP BY b.bucket, b.lo, b.hi, b.ord ORDER BY b.ord"""
    )


_SESSION_COLUMNS = ("session_id, user_id, start_time, end_time, visit_length, step_length, "
                    "search_keywords, click_category_ids, age, professional, city, sex")

SCAN_ACTIONS_BY_DATE_SQL = """SELECT * FROM user_visit_action
WHERE TRY_CAST(date AS DATE) BETWEEN DATE '2026-11-02' AND DATE '2026-11-03'"""

SCAN_USERS_SQL = "SELECT user_id, age, professional, city, sex FROM user_info"

SCAN_CATALOG_TABLE_SQL = "SELECT * FROM user_visit_action"

NORMALIZE_ACTIONS_SQL = PRELUDE + "SELECT * FROM norm"

ACTION_LOG_REJECTS_SQL = f"""SELECT *, CASE WHEN NOT {_SESSION_OK} THEN 'no_session' ELSE 'bad_time' END AS reason
FROM user_visit_action WHERE NOT ({_SESSION_OK} AND {_TIME_OK})"""


def _first(key: str) -> str:
    return (f"CASE WHEN json_type(json_extract(task_param, '$.{key}')) = 'ARRAY' "
            f"THEN nullif(json_extract_string(task_param, '$.{key}[0]'), '') END")


def _text_list(key: str) -> str:
    items = f"list_filter(string_split({_first(key)}, ','), lambda x: x <> '')"
    return f"CASE WHEN len({items}) > 0 THEN {items} END"


def _int_list(key: str) -> str:
    items = _id_list(_first(key))
    return f"CASE WHEN len({items}) > 0 THEN {items} END"


def _valid(expr: str) -> str:
    return f"CASE WHEN valid THEN {expr} END"


DECODE_TASK_PARAMS_SQL = f"""SELECT task_id, task_type, valid,
  {_valid("CASE WHEN regexp_full_match(" + _first('startDate') + ", '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(" + _first('startDate') + " AS DATE) END")} AS start_date,
  {_valid("CASE WHEN regexp_full_match(" + _first('endDate') + ", '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(" + _first('endDate') + " AS DATE) END")} AS end_date,
  {_valid("CASE WHEN regexp_full_match(" + _first('startAge') + ", '[+-]?[0-9]+') THEN TRY_CAST(" + _first('startAge') + " AS INTEGER) END")} AS start_age,
  {_valid("CASE WHEN regexp_full_match(" + _first('endAge') + ", '[+-]?[0-9]+') THEN TRY_CAST(" + _first('endAge') + " AS INTEGER) END")} AS end_age,
  {_valid(_text_list('professionals'))} AS professionals,
  {_valid(_text_list('cities'))} AS cities,
  {_valid(_first('sex'))} AS sex,
  {_valid(_text_list('keywords'))} AS keywords,
  {_valid(_int_list('categoryIds'))} AS category_ids,
  {_valid(_int_list('targetPageFlow'))} AS target_page_flow
FROM (
  SELECT * REPLACE (CASE WHEN valid THEN task_param END AS task_param) FROM (
    SELECT *, coalesce(json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) AS valid
    FROM task))"""

SESSION_SUMMARY_SQL = PRELUDE + """SELECT session_id, user_id, start_time, end_time, visit_length, step_length
FROM m_sessions"""

SESSION_INTEREST_SETS_SQL = PRELUDE + "SELECT session_id, search_keywords, click_category_ids FROM m_sessions"

SESSIONS_WITH_USERS_SQL = PRELUDE + "SELECT * FROM m_swu"

FILTER_AGE_RANGE_SQL = PRELUDE + "SELECT * FROM m_swu WHERE age BETWEEN 10 AND 50"

FILTER_PROFESSIONALS_SQL = PRELUDE + "SELECT * FROM m_swu WHERE professional IN ('engineer', 'teacher', 'designer')"

FILTER_CITIES_SQL = PRELUDE + "SELECT * FROM m_swu WHERE city IN ('Anou', 'Ninganmei', 'Jinkaida')"

FILTER_SEX_SQL = PRELUDE + "SELECT * FROM m_swu WHERE sex = 'female'"

FILTER_KEYWORDS_SQL = PRELUDE + "SELECT * FROM m_swu WHERE list_has_any(search_keywords, ['sushi', '堡火电', 'coffee'])"

FILTER_CLICK_CATEGORIES_SQL = PRELUDE + """SELECT * FROM m_swu
WHERE list_has_any(click_category_ids, [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]::BIGINT[])"""

FILTER_SESSIONS_SQL = PRELUDE.replace("WITH ", "WITH decoded AS (" + DECODE_TASK_PARAMS_SQL + """
  WHERE task_name = 'all filters'),
""", 1) + f"""SELECT {', '.join('x.' + c for c in _SESSION_COLUMNS.split(', '))} FROM (
  SELECT s.*, u.age, u.professional, u.city, u.sex FROM (
    SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time, max(action_time) AS end_time,
           CAST(date_diff('second', min(action_time), max(action_time)) AS BIGINT) AS visit_length,
           CAST(count(*) AS BIGINT) AS step_length,
           coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))),
                    CAST([] AS VARCHAR[])) AS search_keywords,
           coalesce(list_sort(list_distinct(list(click_category_id))), CAST([] AS BIGINT[])) AS click_category_ids
    FROM norm, decoded d
    WHERE (d.start_date IS NULL OR norm.date >= d.start_date) AND (d.end_date IS NULL OR norm.date <= d.end_date)
    GROUP BY session_id) s
  JOIN user_info u ON s.user_id = u.user_id) x, decoded d
WHERE (d.start_age IS NULL OR d.end_age IS NULL OR x.age BETWEEN d.start_age AND d.end_age)
  AND (d.professionals IS NULL OR coalesce(list_contains(d.professionals, x.professional), false))
  AND (d.cities IS NULL OR coalesce(list_contains(d.cities, x.city), false))
  AND (d.sex IS NULL OR coalesce(x.sex = d.sex, false))
  AND (d.keywords IS NULL OR list_has_any(x.search_keywords, d.keywords))
  AND (d.category_ids IS NULL OR list_has_any(x.click_category_ids, d.category_ids))"""

COHORT_ACTIONS_SQL = PRELUDE + "SELECT * FROM m_cohort_actions"

VISIT_LENGTH_HISTOGRAM_SQL = _histogram("visit_length", _VISIT, "min_seconds", "max_seconds")

STEP_LENGTH_HISTOGRAM_SQL = _histogram("step_length", _STEP, "min_steps", "max_steps")

SESSION_AGGR_STAT_SQL = PRELUDE + "SELECT session_count, " + ", ".join(
    [f"{_ratio(f'v{i}')} AS visit_length_{b}_ratio" for i, (b, _, _) in enumerate(_VISIT)]
    + [f"{_ratio(f's{i}')} AS step_length_{b}_ratio" for i, (b, _, _) in enumerate(_STEP)]
) + "\nFROM (SELECT CAST(count(*) AS BIGINT) AS session_count, " + ", ".join(
    [f"count_if({_in('visit_length', lo, hi)}) AS v{i}" for i, (_, lo, hi) in enumerate(_VISIT)]
    + [f"count_if({_in('step_length', lo, hi)}) AS s{i}" for i, (_, lo, hi) in enumerate(_STEP)]
) + " FROM m_cohort)"

CATEGORY_EVENTS_SQL = PRELUDE + "SELECT session_id, category_id, kind FROM events"

CATEGORY_CLICK_COUNTS_SQL = PRELUDE + "SELECT category_id, click_count FROM counts WHERE click_count > 0"

CATEGORY_ORDER_COUNTS_SQL = PRELUDE + "SELECT category_id, order_count FROM counts WHERE order_count > 0"

CATEGORY_PAY_COUNTS_SQL = PRELUDE + "SELECT category_id, pay_count FROM counts WHERE pay_count > 0"

VISITED_CATEGORIES_SQL = PRELUDE + "SELECT DISTINCT category_id FROM events"

CATEGORY_COUNTS_SQL = PRELUDE + "SELECT * FROM counts"

CATEGORY_RANKING_SQL = PRELUDE + "SELECT * FROM ranking"

TOP10_CATEGORIES_SQL = PRELUDE + "SELECT * FROM top10"

SESSION_CATEGORY_CLICKS_SQL = PRELUDE + "SELECT * FROM session_clicks"

TOP_CATEGORY_SESSION_CLICKS_SQL = PRELUDE + "SELECT * FROM top_clicks"

TOP_SESSIONS_PER_CATEGORY_SQL = PRELUDE + "SELECT * FROM top_sessions"

TOP_SESSION_DETAILS_SQL = PRELUDE + """SELECT * FROM m_actions
WHERE session_id IN (SELECT session_id FROM top_sessions)"""

SESSIONS_PER_HOUR_SQL = PRELUDE + "SELECT * FROM per_hour"

HOURLY_SAMPLE_QUOTA_SQL = PRELUDE + "SELECT * FROM quota"

STRATIFIED_SESSION_SAMPLE_SQL = PRELUDE + "SELECT * FROM sample"

SAMPLED_SESSION_DETAILS_SQL = PRELUDE + """SELECT * FROM d_actions
WHERE session_id IN (SELECT session_id FROM sample)"""

PAGE_TRANSITIONS_SQL = PRELUDE + "SELECT * FROM transitions"

PAGE_FLOW_MATCHES_SQL = PRELUDE + "SELECT * FROM matches"

PAGE_SPLIT_COUNTS_SQL = PRELUDE + "SELECT * FROM split_counts"

PAGE_ACTION_COUNTS_SQL = PRELUDE + "SELECT * FROM page_counts"

PAGE_CONVERSION_RATES_SQL = PRELUDE + "SELECT * FROM rates"


_MONTH_TASK = "(SELECT task_id FROM task WHERE task_name = 'month cohort aged 10-50')"
_TWO_DAY_TASK = "(SELECT task_id FROM task WHERE task_name = 'two-day sample aged 10-50')"
_CHECKOUT_TASK = "(SELECT task_id FROM task WHERE task_name = 'checkout flow')"

SINK_SESSION_AGGR_STAT_SQL = (
    f"SELECT {_MONTH_TASK} AS task_id, * FROM (" + SESSION_AGGR_STAT_SQL + ")"
)

SINK_TOP10_CATEGORY_SQL = PRELUDE + f"""SELECT {_MONTH_TASK} AS task_id, category_id, click_count, order_count, pay_count
FROM top10"""

SINK_TOP10_CATEGORY_SESSION_SQL = PRELUDE + f"""SELECT {_MONTH_TASK} AS task_id, category_id, session_id, click_count
FROM top_sessions"""

_TWO_DAY_CATEGORIES = _CATEGORIES.replace("m_cohort_actions", "d_cohort_actions")

_TWO_DAY_PRELUDE = PRELUDE.rstrip() + ",\n" + _TWO_DAY_CATEGORIES.replace("events AS", "d_events AS").replace(
    "FROM events", "FROM d_events").replace("counts AS", "d_counts AS").replace("FROM counts", "FROM d_counts").replace(
    "ranking AS", "d_ranking AS").replace("FROM ranking", "FROM d_ranking").replace("top10 AS", "d_top10 AS").replace(
    "FROM top10", "FROM d_top10").replace("session_clicks AS", "d_session_clicks AS").replace(
    "FROM session_clicks", "FROM d_session_clicks").replace("top_clicks AS", "d_top_clicks AS").replace(
    "FROM top_clicks", "FROM d_top_clicks").replace("top_sessions AS", "d_top_sessions AS") + "\n"

_LIST_TEXT = "CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform({c}, lambda x: CAST(x AS VARCHAR)), ',') END"

SINK_SESSION_RANDOM_EXTRACT_SQL = PRELUDE + f"""SELECT {_TWO_DAY_TASK} AS task_id, session_id,
       strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
       array_to_string(search_keywords, ',') AS search_keywords,
       {_LIST_TEXT.format(c='click_category_ids')} AS click_category_ids
FROM sample"""

SINK_SESSION_DETAIL_SQL = _TWO_DAY_PRELUDE + f"""SELECT {_TWO_DAY_TASK} AS task_id, user_id, session_id, page_id,
       strftime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time, search_keyword, click_category_id, click_product_id,
       {_LIST_TEXT.format(c='order_category_ids')} AS order_category_ids,
       {_LIST_TEXT.format(c='order_product_ids')} AS order_product_ids,
       {_LIST_TEXT.format(c='pay_category_ids')} AS pay_category_ids,
       {_LIST_TEXT.format(c='pay_product_ids')} AS pay_product_ids
FROM d_actions
WHERE session_id IN (SELECT session_id FROM sample UNION SELECT session_id FROM d_top_sessions)"""

SESSION_ANALYSIS_JOB_SQL = _TWO_DAY_PRELUDE + f"""SELECT {_TWO_DAY_TASK} AS task_id, table_name, CAST(row_count AS BIGINT) AS row_count
FROM (
  SELECT 'session_aggr_stat' AS table_name, 1 AS row_count
  UNION ALL SELECT 'session_random_extract', (SELECT count(*) FROM sample)
  UNION ALL SELECT 'session_detail', (SELECT count(*) FROM d_actions WHERE session_id IN
                                       (SELECT session_id FROM sample UNION SELECT session_id FROM d_top_sessions))
  UNION ALL SELECT 'top10_category', (SELECT count(*) FROM d_top10)
  UNION ALL SELECT 'top10_category_session', (SELECT count(*) FROM d_top_sessions))"""

PAGE_FLOW_JOB_SQL = PRELUDE + f"SELECT {_CHECKOUT_TASK} AS task_id, * FROM rates"

INGEST_ACTION_LOG_SQL = NORMALIZE_ACTIONS_SQL

STREAMING_INGEST_ACTION_LOG_SQL = NORMALIZE_ACTIONS_SQL

JDBC_APPEND_SQL = "SELECT product_id, product_name, extend_info FROM product_info"

JDBC_READ_TASK_SQL = "SELECT * FROM task WHERE task_name = 'checkout flow'"

STREAMING_SESSION_SUMMARY_SQL = PRELUDE + """SELECT session_id, user_id, start_time, end_time, visit_length, step_length
FROM a_sessions"""

STREAMING_CATEGORY_COUNTS_SQL = PRELUDE + """SELECT category_id,
       CAST(count_if(kind = 'click') AS BIGINT) AS click_count,
       CAST(count_if(kind = 'order') AS BIGINT) AS order_count,
       CAST(count_if(kind = 'pay') AS BIGINT) AS pay_count
FROM (
  SELECT click_category_id AS category_id, 'click' AS kind FROM a_actions WHERE click_category_id IS NOT NULL
  UNION ALL SELECT unnest(order_category_ids), 'order' FROM a_actions
  UNION ALL SELECT unnest(pay_category_ids), 'pay' FROM a_actions)
GROUP BY category_id"""

STREAMING_PAGE_SPLIT_COUNTS_SQL = PRELUDE.replace("FROM m_actions WHERE page_id IS NOT NULL", "FROM a_actions WHERE page_id IS NOT NULL", 1) + "SELECT * FROM split_counts"


PRODUCT_ANALYSIS_JOB_SQL = PRELUDE + """SELECT c.city_id, c.rank, c.product_id, p.product_name,
       CASE WHEN regexp_full_match(p.status_text, '[+-]?[0-9]+') THEN TRY_CAST(p.status_text AS INTEGER) END
         AS product_status,
       c.click_count
FROM (
  SELECT city_id, product_id, click_count,
         CAST(row_number() OVER (PARTITION BY city_id ORDER BY click_count DESC, product_id) AS INTEGER) AS rank
  FROM (SELECT city_id, click_product_id AS product_id, CAST(count(*) AS BIGINT) AS click_count
        FROM m_actions WHERE click_product_id IS NOT NULL AND city_id IS NOT NULL GROUP BY 1, 2)) c
LEFT JOIN (
  SELECT product_id, product_name,
         CASE WHEN json_valid(extend_info) THEN
           CASE WHEN json_type(json_extract(extend_info, '$.product_status')) IN ('OBJECT', 'ARRAY')
                THEN CAST(json_extract(extend_info, '$.product_status') AS VARCHAR)
                ELSE json_extract_string(extend_info, '$.product_status') END END AS status_text
  FROM product_info) p ON p.product_id = c.product_id
WHERE c.rank <= 3"""


PAGE_FLOW_ALL_TASKS_SQL = PRELUDE.rstrip() + """,
decoded AS (""" + DECODE_TASK_PARAMS_SQL + """),
page_tasks AS (
  SELECT task_id, start_date, end_date, target_page_flow AS flow FROM decoded WHERE task_type = 'page' AND valid
),
task_pairs AS (
  SELECT task_id, min(step) AS step, from_page, to_page FROM (
    SELECT task_id, i AS step, flow[i] AS from_page, flow[i + 1] AS to_page
    FROM (SELECT task_id, flow, unnest(generate_series(1, len(flow) - 1)) AS i FROM page_tasks))
  GROUP BY task_id, from_page, to_page
),
task_actions AS (
  SELECT t.task_id, n.session_id, n.action_time, n.page_id
  FROM page_tasks t JOIN norm n
    ON (t.start_date IS NULL OR n.date >= t.start_date) AND (t.end_date IS NULL OR n.date <= t.end_date)
  WHERE n.page_id IS NOT NULL
),
task_transitions AS (
  SELECT task_id, lag(page_id) OVER w AS from_page, page_id AS to_page FROM task_actions
  WINDOW w AS (PARTITION BY task_id, session_id ORDER BY action_time, page_id)
),
task_matches AS (
  SELECT task_id, from_page, to_page, count(*) AS n FROM task_transitions
  WHERE from_page IS NOT NULL GROUP BY task_id, from_page, to_page
),
task_page_counts AS (
  SELECT task_id, page_id, count(*) AS n FROM task_actions GROUP BY task_id, page_id
)
SELECT p.task_id, CAST(p.step AS INTEGER) AS step, CAST(p.from_page AS VARCHAR) || '_' || CAST(p.to_page AS VARCHAR) AS split,
       p.from_page, p.to_page, CAST(coalesce(m.n, 0) AS BIGINT) AS match_count,
       CAST(coalesce(c.n, 0) AS BIGINT) AS from_page_actions,
       CASE WHEN coalesce(c.n, 0) > 0 THEN CAST((200 * coalesce(m.n, 0) + c.n) // (2 * c.n) AS DOUBLE) / 100 END
         AS convert_rate
FROM task_pairs p
LEFT JOIN task_matches m ON m.task_id = p.task_id AND m.from_page = p.from_page AND m.to_page = p.to_page
LEFT JOIN task_page_counts c ON c.task_id = p.task_id AND c.page_id = p.from_page"""


SESSION_ANALYSIS_ALL_TASKS_SQL = PRELUDE.rstrip() + """,
decoded AS (""" + DECODE_TASK_PARAMS_SQL + """),
session_tasks AS (SELECT * FROM decoded WHERE task_type = 'session'),
valid_tasks AS (SELECT * FROM session_tasks WHERE valid),
t_actions AS (
  SELECT t.task_id, n.* FROM valid_tasks t JOIN norm n
    ON (t.start_date IS NULL OR n.date >= t.start_date) AND (t.end_date IS NULL OR n.date <= t.end_date)
),
t_sessions AS (
  SELECT task_id, session_id, min(user_id) AS user_id, min(action_time) AS start_time,
         coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))),
                  CAST([] AS VARCHAR[])) AS search_keywords,
         coalesce(list_sort(list_distinct(list(click_category_id))), CAST([] AS BIGINT[])) AS click_category_ids
  FROM t_actions GROUP BY task_id, session_id
),
t_cohort AS (
  SELECT s.task_id, s.session_id, s.start_time, CAST(s.start_time AS DATE) AS sd, hour(s.start_time) AS sh
  FROM t_sessions s JOIN user_info u ON s.user_id = u.user_id JOIN valid_tasks d ON d.task_id = s.task_id
  WHERE (d.start_age IS NULL OR d.end_age IS NULL OR u.age BETWEEN d.start_age AND d.end_age)
    AND (d.professionals IS NULL OR coalesce(list_contains(d.professionals, u.professional), false))
    AND (d.cities IS NULL OR coalesce(list_contains(d.cities, u.city), false))
    AND (d.sex IS NULL OR coalesce(u.sex = d.sex, false))
    AND (d.keywords IS NULL OR list_has_any(s.search_keywords, d.keywords))
    AND (d.category_ids IS NULL OR list_has_any(s.click_category_ids, d.category_ids))
),
t_per_hour AS (SELECT task_id, sd, sh, count(*) AS n FROM t_cohort GROUP BY task_id, sd, sh),
t_days AS (SELECT task_id, count(DISTINCT sd) AS days FROM t_per_hour GROUP BY task_id),
t_quota AS (
  SELECT h.task_id, h.sd, h.sh,
         least(h.n, (h.n * (100 // d.days)) // (sum(h.n) OVER (PARTITION BY h.task_id, h.sd))) AS quota
  FROM t_per_hour h JOIN t_days d USING (task_id)
),
t_sample AS (
  SELECT c.task_id, c.session_id FROM (
    SELECT *, row_number() OVER (PARTITION BY task_id, sd, sh ORDER BY md5('42:' || session_id), session_id) AS draw
    FROM t_cohort) c
  JOIN t_quota q ON q.task_id = c.task_id AND q.sd = c.sd AND q.sh = c.sh
  WHERE c.draw <= q.quota
),
t_cohort_actions AS (
  SELECT a.* FROM t_actions a
  WHERE EXISTS (SELECT 1 FROM t_cohort c WHERE c.task_id = a.task_id AND c.session_id = a.session_id)
),
t_events AS (
  SELECT task_id, click_category_id AS category_id, 'click' AS kind FROM t_cohort_actions WHERE click_category_id IS NOT NULL
  UNION ALL SELECT task_id, unnest(order_category_ids), 'order' FROM t_cohort_actions
  UNION ALL SELECT task_id, unnest(pay_category_ids), 'pay' FROM t_cohort_actions
),
t_counts AS (
  SELECT task_id, category_id, count_if(kind = 'click') AS c, count_if(kind = 'order') AS o, count_if(kind = 'pay') AS p
  FROM t_events GROUP BY task_id, category_id
),
t_top10 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY c DESC, o DESC, p DESC, category_id) AS rk
                 FROM t_counts) WHERE rk <= 10
),
t_clicks AS (
  SELECT task_id, click_category_id AS category_id, session_id, count(*) AS n
  FROM t_cohort_actions WHERE click_category_id IS NOT NULL GROUP BY task_id, click_category_id, session_id
),
t_top_sessions AS (
  SELECT * FROM (
    SELECT k.task_id, k.category_id, k.session_id,
           row_number() OVER (PARTITION BY k.task_id, k.category_id ORDER BY k.n DESC, k.session_id) AS rk
    FROM t_clicks k JOIN t_top10 t ON t.task_id = k.task_id AND t.category_id = k.category_id)
  WHERE rk <= 5
),
t_chosen AS (
  SELECT task_id, session_id FROM t_sample UNION SELECT task_id, session_id FROM t_top_sessions
),
t_detail AS (
  SELECT a.task_id, count(*) AS n FROM t_actions a
  WHERE EXISTS (SELECT 1 FROM t_chosen x WHERE x.task_id = a.task_id AND x.session_id = a.session_id)
  GROUP BY a.task_id
)
SELECT s.task_id,
       CASE WHEN s.valid THEN 'done' ELSE 'rejected' END AS status,
       CAST(CASE WHEN s.valid THEN 1 END AS BIGINT) AS session_aggr_stat_rows,
       CAST(CASE WHEN s.valid THEN (SELECT count(*) FROM t_sample x WHERE x.task_id = s.task_id) END AS BIGINT)
         AS session_random_extract_rows,
       CAST(CASE WHEN s.valid THEN coalesce((SELECT n FROM t_detail x WHERE x.task_id = s.task_id), 0) END AS BIGINT)
         AS session_detail_rows,
       CAST(CASE WHEN s.valid THEN (SELECT count(*) FROM t_top10 x WHERE x.task_id = s.task_id) END AS BIGINT)
         AS top10_category_rows,
       CAST(CASE WHEN s.valid THEN (SELECT count(*) FROM t_top_sessions x WHERE x.task_id = s.task_id) END AS BIGINT)
         AS top10_category_session_rows
FROM session_tasks s"""


PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + _NORM + """,
bought AS (SELECT DISTINCT session_id, unnest(pay_product_ids) AS product FROM norm),
sold AS (SELECT product, count(*) AS sessions FROM bought GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS session_count,
       any_value(x.sessions) AS a_sessions, any_value(y.sessions) AS b_sessions
FROM bought a JOIN bought b ON a.session_id = b.session_id AND a.product < b.product
JOIN sold x ON x.product = a.product JOIN sold y ON y.product = b.product
GROUP BY a.product, b.product"""

SEARCH_KEYWORD_REPORT_SQL = "WITH " + _NORM + """,
searches AS (
  SELECT lower(trim(search_keyword, ' ')) AS keyword, session_id, min(action_time) AS searched, count(*) AS n
  FROM norm WHERE trim(search_keyword, ' ') <> '' GROUP BY ALL
),
later AS (
  SELECT s.keyword, s.session_id, any_value(s.n) AS n,
         coalesce(bool_or(a.click_category_id IS NOT NULL OR a.click_product_id IS NOT NULL), false) AS clicked,
         coalesce(bool_or(len(a.order_category_ids) > 0 OR len(a.order_product_ids) > 0), false) AS ordered,
         coalesce(bool_or(len(a.pay_category_ids) > 0 OR len(a.pay_product_ids) > 0), false) AS paid
  FROM searches s JOIN norm a ON a.session_id = s.session_id AND a.action_time >= s.searched
  GROUP BY s.keyword, s.session_id
)
SELECT keyword, CAST(sum(n) AS BIGINT) AS search_count, count(*) AS session_count,
       count(*) FILTER (WHERE clicked) AS clicked_sessions, count(*) FILTER (WHERE ordered) AS ordered_sessions,
       count(*) FILTER (WHERE paid) AS paid_sessions
FROM later GROUP BY keyword"""

SEARCH_PAYMENT_ATTRIBUTION_SQL = "WITH " + _NORM + """,
searches AS (
  SELECT user_id, action_time, min(lower(trim(search_keyword, ' '))) AS keyword
  FROM norm WHERE user_id IS NOT NULL AND trim(search_keyword, ' ') <> '' GROUP BY ALL
),
payments AS (SELECT user_id, action_time, unnest(pay_category_ids) AS category_id FROM norm WHERE user_id IS NOT NULL)
SELECT coalesce(s.keyword, '') AS keyword, p.category_id, count(*) AS payment_count
FROM payments p ASOF LEFT JOIN searches s ON s.user_id = p.user_id AND p.action_time >= s.action_time
GROUP BY ALL"""

PRODUCT_RECOMMENDATIONS_SQL = "WITH " + _NORM + """,
bought AS (SELECT DISTINCT user_id, unnest(pay_product_ids) AS product FROM norm WHERE user_id IS NOT NULL),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
both_bought AS (
  SELECT a.product AS owned, b.product AS product, count(*) AS n
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product <> b.product GROUP BY ALL
),
scores AS (
  SELECT u.user_id, c.product AS product_id, round(sum(c.n / sqrt(CAST(x.n AS DOUBLE) * y.n)), 6) AS score
  FROM bought u JOIN both_bought c ON c.owned = u.product
  JOIN buyers x ON x.product = c.owned JOIN buyers y ON y.product = c.product
  GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INT) AS rank, product_id, score
FROM scores s WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = s.user_id AND b.product = s.product_id)
QUALIFY rank <= 10"""

# Paths of up to 12 pages are listed; the frequent ones of the tables are shorter.
FREQUENT_PAGE_PATHS_SQL = "WITH " + _NORM + """,
walks AS (
  SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages
  FROM norm WHERE page_id IS NOT NULL GROUP BY session_id
),
starts AS (SELECT session_id, pages, unnest(range(1, len(pages))) AS first FROM walks),
parts AS (SELECT session_id, pages[first : first + 11] AS pages FROM starts),
taken AS (SELECT DISTINCT session_id, pages[1 : n] AS path FROM (SELECT *, unnest(range(2, len(pages) + 1)) AS n FROM parts)),
total AS (SELECT count(*) AS n FROM walks)
SELECT array_to_string(path, '_') AS path, CAST(len(path) AS INT) AS length, count(*) AS session_count, any_value(total.n) AS total_sessions
FROM taken, total GROUP BY taken.path
HAVING count(*) * 100 >= any_value(total.n) AND count(*) > 1"""

ORDERED_PAGE_FUNNEL_SQL = "WITH RECURSIVE " + _NORM + """,
decoded AS (""" + DECODE_TASK_PARAMS_SQL + """),
flows AS (SELECT task_id, start_date, end_date, target_page_flow AS flow FROM decoded WHERE task_type = 'page' AND valid AND len(target_page_flow) > 0),
visits AS (
  SELECT DISTINCT f.task_id, f.flow, n.session_id, n.action_time, n.page_id
  FROM flows f JOIN norm n ON list_contains(f.flow, n.page_id) AND n.date >= coalesce(f.start_date, n.date) AND n.date <= coalesce(f.end_date, n.date)
),
walks AS (
  SELECT task_id, session_id, 1 AS step, action_time AS started, action_time AS reached FROM visits WHERE page_id = flow[1]
  UNION
  SELECT w.task_id, w.session_id, w.step + 1, w.started, v.action_time
  FROM walks w JOIN visits v ON v.task_id = w.task_id AND v.session_id = w.session_id AND v.page_id = v.flow[w.step + 1]
   AND v.action_time > w.reached AND v.action_time <= w.started + INTERVAL 1800 SECONDS
),
reached AS (SELECT task_id, step, count(DISTINCT session_id) AS n FROM walks GROUP BY task_id, step),
steps AS (SELECT task_id, flow, CAST(unnest(range(1, len(flow) + 1)) AS INT) AS step FROM flows)
SELECT s.task_id, s.step, s.flow[s.step] AS page_id, coalesce(r.n, 0) AS session_count,
       CASE WHEN f.n > 0 THEN ((200 * coalesce(r.n, 0) + f.n) // (2 * f.n)) / 100.0 END AS reach_rate
FROM steps s LEFT JOIN reached r ON r.task_id = s.task_id AND r.step = s.step LEFT JOIN reached f ON f.task_id = s.task_id AND f.step = 1"""

STREAMING_UNPAID_ORDERS_SQL = "WITH " + _NORM + """,
orders AS (SELECT DISTINCT session_id, unnest(order_product_ids) AS product_id, action_time AS order_time FROM norm),
payments AS (SELECT DISTINCT session_id, unnest(pay_product_ids) AS product_id, action_time AS pay_time FROM norm),
visitors AS (SELECT session_id, min(user_id) AS user_id FROM norm GROUP BY session_id)
SELECT o.session_id, o.product_id, o.order_time, v.user_id
FROM orders o JOIN visitors v ON v.session_id = o.session_id
WHERE o.order_time + INTERVAL 1800 SECONDS < (SELECT max(action_time) FROM norm)
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.session_id = o.session_id AND p.product_id = o.product_id
                  AND p.pay_time BETWEEN o.order_time AND o.order_time + INTERVAL 1800 SECONDS)"""

USER_VISITS_SQL = "WITH " + _NORM + """,
paused AS (
  SELECT user_id, action_time, coalesce(date_diff('second', lag(action_time) OVER w, action_time) > 1800, true) AS begins
  FROM norm WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY action_time)
),
numbered AS (
  SELECT user_id, action_time,
         count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY action_time RANGE UNBOUNDED PRECEDING) AS visit
  FROM paused
)
SELECT user_id, CAST(visit AS INT) AS visit, min(action_time) AS start_time, max(action_time) AS end_time, CAST(count(*) AS INT) AS action_count
FROM numbered GROUP BY user_id, visit"""

OPEN_SESSIONS_SQL = "WITH " + _NORM + """,
sessions AS (SELECT date_trunc('minute', min(action_time)) AS first, date_trunc('minute', max(action_time)) AS last FROM norm GROUP BY session_id),
minutes AS (SELECT unnest(generate_series(min(first), max(last), INTERVAL 1 MINUTE)) AS minute FROM sessions),
opened AS (SELECT first AS minute, count(*) AS n FROM sessions GROUP BY first),
closed AS (SELECT last + INTERVAL 1 MINUTE AS minute, count(*) AS n FROM sessions GROUP BY last)
SELECT minute, CAST(sum(coalesce(o.n, 0) - coalesce(c.n, 0)) OVER (ORDER BY minute) AS BIGINT) AS open_sessions
FROM minutes LEFT JOIN opened o USING (minute) LEFT JOIN closed c USING (minute)"""

# Exact counts; the sketches equal them as long as a category has fewer than 4096 visitors.
RETURNING_VISITORS_SQL = "WITH " + _NORM + """,
visitors AS (
  SELECT click_category_id AS category_id, user_id, bool_or(action_time < '2026-11-16') AS early, bool_or(action_time >= '2026-11-16') AS late
  FROM norm WHERE user_id IS NOT NULL AND click_category_id IS NOT NULL GROUP BY ALL
)
SELECT category_id, count(*) FILTER (WHERE early) AS early_visitors, count(*) FILTER (WHERE late) AS late_visitors,
       count(*) FILTER (WHERE early AND late) AS returning_visitors
FROM visitors GROUP BY category_id"""


def report_sql() -> dict[str, str]:
    """Every report's reference SQL, by report name."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
