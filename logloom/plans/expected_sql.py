"""DuckDB SQL stating the exact result of each query that has one.

Each constant is one query over the raw tables, registered as views under
their table names.  They restate the parsing rules independently of the
Spark code (plain ``BETWEEN`` joins, list functions, ``QUALIFY``), so
comparing a job with its statement checks both the rules and the plan.
Timestamps are expressed in UTC.
"""

from __future__ import annotations


def _split(expr: str, delim: str) -> str:
    """Split on every ``delim``, dropping empty pieces at the end (1-based lists)."""
    cls = f"[{delim}]"
    stripped = f"regexp_replace({expr}, '{cls}+$', '')"
    return (f"(CASE WHEN {expr} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({stripped}, '{delim}') END)")


def _ip_number(ip: str) -> str:
    parts = [f"try_cast(string_split({ip}, '.')[{i}] AS BIGINT)" for i in range(1, 5)]
    n = "0::BIGINT"
    for p in parts:
        n = f"(({n} << 8) | {p})"
    return n


_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_FIRST = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[1-9])"
_STRICT_IP = rf"{_FIRST}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
_DOTTED = r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"


def _finite(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '{_DECIMAL}') "
            f"AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END)")


def _batch(ts: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch({ts}) / {seconds}) * {seconds})::TIMESTAMPTZ"


def _utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


# --- URL log ------------------------------------------------------------------

_VISITS = f"""(SELECT split_part(p[3], '.', 1) AS subject, p[4] AS teacher
  FROM (SELECT {_split('value', '/')} AS p FROM course_visits) WHERE len(p) >= 4)"""
_VISIT_COUNTS = f"(SELECT subject, teacher, count(*) AS cnts FROM {_VISITS} GROUP BY ALL)"

VISIT_RECORDS = f"SELECT subject, teacher FROM {_VISITS}"
DISTINCT_SUBJECTS = f"SELECT DISTINCT subject FROM {_VISITS}"
VISIT_COUNTS = f"SELECT subject, teacher, cnts FROM {_VISIT_COUNTS}"
TOP_TWO_TEACHERS = f"""SELECT subject, teacher, cnts,
  CAST(row_number() OVER (PARTITION BY subject ORDER BY cnts DESC, teacher) AS INTEGER) AS rk
FROM {_VISIT_COUNTS} QUALIFY rk <= 2"""
TEACHER_POSITIONS = f"""SELECT subject, teacher, cnts AS visits,
  CAST(row_number() OVER (PARTITION BY subject ORDER BY cnts DESC, teacher) AS INTEGER) AS position
FROM {_VISIT_COUNTS}"""
TOP_TWO_DISTINCT_COUNTS = f"""SELECT subject,
  CAST(row_number() OVER (PARTITION BY subject ORDER BY cnts DESC) AS INTEGER) AS position,
  teacher, cnts AS visits
FROM (SELECT subject, cnts, min(teacher) AS teacher FROM {_VISIT_COUNTS} GROUP BY ALL)
QUALIFY position <= 2"""
BIGDATA_RANKING = f"""SELECT teacher, cnts,
  CAST(row_number() OVER (ORDER BY cnts DESC, teacher) AS INTEGER) AS position
FROM {_VISIT_COUNTS} WHERE subject = 'bigdata'"""
VISIT_LINE_REJECTS = f"""SELECT value, count(*) AS occurrences
FROM (SELECT value, {_split('value', '/')} AS p FROM course_visits) WHERE len(p) < 4 GROUP BY ALL"""


# --- access log and ranges ----------------------------------------------------

_RANGES = f"""(SELECT DISTINCT CAST(p[3] AS BIGINT) AS start_ip, CAST(p[4] AS BIGINT) AS end_ip,
  p[7] AS province
  FROM (SELECT {_split('value', '|')} AS p FROM ip_ranges)
  WHERE len(p) >= 7 AND regexp_full_match(p[3], '-?[0-9]+') AND regexp_full_match(p[4], '-?[0-9]+')
    AND try_cast(p[3] AS BIGINT) IS NOT NULL AND try_cast(p[4] AS BIGINT) IS NOT NULL)"""
_HITS = f"""(SELECT value, p, p[2] AS ip, {_ip_number('p[2]')} AS ip_num
  FROM (SELECT value, {_split('value', '|')} AS p FROM access_log)
  WHERE regexp_full_match(p[2], '{_DOTTED}'))"""
_LOCATED = f"""(SELECT h.*, coalesce(r.province, '未知') AS province, r.start_ip IS NOT NULL AS matched
  FROM {_HITS} h LEFT JOIN {_RANGES} r ON h.ip_num BETWEEN r.start_ip AND r.end_ip)"""

IP_RANGES = f"SELECT start_ip, end_ip, province FROM {_RANGES}"
ACCESS_IP_NUMBERS = f"SELECT ip, ip_num FROM {_HITS}"
VALID_ACCESS_IPS = f"""SELECT value, p[2] AS ip
FROM (SELECT value, {_split('value', '|')} AS p FROM access_log)
WHERE regexp_full_match(p[2], '{_STRICT_IP}')"""
GEOLOCATED_HITS = f"SELECT value, ip_num, province FROM {_LOCATED}"
HITS_BY_PROVINCE = f"SELECT province, count(*) AS hits FROM {_LOCATED} GROUP BY ALL"
TOP_HOSTS_BY_PROVINCE = f"""SELECT province,
  CAST(row_number() OVER (PARTITION BY province ORDER BY hits DESC, host) AS INTEGER) AS rank,
  host, hits
FROM (SELECT province, p[3] AS host, count(*) AS hits FROM {_LOCATED} WHERE len(p) >= 3 GROUP BY ALL)
QUALIFY rank <= 3"""
UNMATCHED_BLOCKS = f"""SELECT ip_num & ~65535::BIGINT AS block_start, count(*) AS hits,
  count(DISTINCT ip_num) AS distinct_ips
FROM {_LOCATED} WHERE NOT matched GROUP BY ALL"""
HOURLY_HITS_BY_PROVINCE = f"""SELECT date_trunc('hour', strptime(substr(p[1], 1, 14), '%Y%m%d%H%M%S')) AS hour,
  province, count(*) AS hits
FROM {_LOCATED}
WHERE regexp_full_match(p[1], '[0-9]{{20}}')
  AND try_strptime(substr(p[1], 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
GROUP BY ALL"""

_TIMED = f"""(SELECT ip, coalesce(p[5], '') AS user_agent, coalesce(p[3], '') AS host, province,
  strptime(substr(p[1], 1, 14), '%Y%m%d%H%M%S') + to_microseconds(CAST(substr(p[1], 15, 6) AS BIGINT)) AS hit_time
FROM {_LOCATED}
WHERE regexp_full_match(p[1], '[0-9]{{20}}')
  AND try_strptime(substr(p[1], 1, 14), '%Y%m%d%H%M%S') IS NOT NULL)"""
ACCESS_SESSIONS = f"""SELECT ip, user_agent, min(hit_time) AS start_time, max(hit_time) AS end_time, count(*) AS hits,
  count(DISTINCT host) AS hosts, province
FROM (SELECT *, sum(CASE WHEN pause > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER
        (PARTITION BY ip, user_agent ORDER BY hit_time) AS number
      FROM (SELECT *, hit_time - lag(hit_time) OVER (PARTITION BY ip, user_agent ORDER BY hit_time) AS pause FROM {_TIMED}))
GROUP BY ip, user_agent, province, number"""


# --- orders -------------------------------------------------------------------

_ORDER_MESSAGES = 'SELECT DISTINCT topic, "partition", "offset", ts, value FROM order_messages'
_VALIDATED = f"""(SELECT topic, "partition", "offset", ts, value, p,
  CASE WHEN value IS NULL OR len(p) <> 6 OR NOT regexp_full_match(p[2], '{_STRICT_IP}') THEN 'shape'
       WHEN {_finite('p[5]')} IS NULL
         OR NOT (regexp_full_match(p[6], '{_DECIMAL}') AND isfinite(try_cast(p[6] AS FLOAT)))
       THEN 'number' END AS reject_reason
  FROM (SELECT *, {_split('value', ' ')} AS p FROM ({_ORDER_MESSAGES})))"""
_CLEAN = f"""(SELECT topic, "partition", "offset", ts, p[1] AS "user", {_ip_number('p[2]')} AS ip_num,
  p[3] AS category, p[4] AS product, CAST(p[5] AS DOUBLE) AS price, CAST(p[6] AS FLOAT) AS quantity,
  CAST(p[5] AS DOUBLE) * CAST(CAST(p[6] AS FLOAT) AS DOUBLE) AS total
  FROM {_VALIDATED} WHERE reject_reason IS NULL)"""
_LOCATED_ORDERS = f"""(SELECT c.*, coalesce(r.province, '未知') AS province
  FROM {_CLEAN} c LEFT JOIN {_RANGES} r ON c.ip_num BETWEEN r.start_ip AND r.end_ip)"""
_COUNTERS = f"""(SELECT ts, 'total' AS metric, '' AS key, total AS value FROM {_LOCATED_ORDERS}
  UNION ALL SELECT ts, 'category', category, total FROM {_LOCATED_ORDERS}
  UNION ALL SELECT ts, 'province', province, total FROM {_LOCATED_ORDERS})"""

ORDER_VALIDATION = f'SELECT topic, "partition", "offset", value, reject_reason FROM {_VALIDATED}'
CLEAN_ORDERS = f"""SELECT topic, "partition", "offset", {_utc('ts')} AS ts, "user", ip_num, category,
  product, price, quantity, total FROM {_CLEAN}"""
REVENUE_TOTAL = f"SELECT sum(total) AS revenue FROM {_CLEAN} HAVING count(*) > 0"
REVENUE_BY_CATEGORY = f"SELECT category, sum(total) AS revenue FROM {_CLEAN} GROUP BY ALL"
REVENUE_BY_PROVINCE = f"SELECT province, sum(total) AS revenue FROM {_LOCATED_ORDERS} GROUP BY ALL"
REVENUE_BY_PROVINCE_CATEGORY = f"""SELECT province, category, sum(total) AS revenue, count(*) AS orders
FROM {_LOCATED_ORDERS} GROUP BY ALL"""
HOURLY_REVENUE_BY_CATEGORY = f"""SELECT date_trunc('hour', {_utc('ts')}) AS hour, category,
  sum(total) AS revenue, count(*) AS orders FROM {_CLEAN} GROUP BY ALL"""
BUYER_REVENUE = f"""SELECT "user", sum(total) AS revenue, count(*) AS orders,
  count(DISTINCT category) AS categories FROM {_CLEAN} GROUP BY ALL"""
TOP_BUYERS_BY_PROVINCE = f"""SELECT province,
  CAST(row_number() OVER (PARTITION BY province ORDER BY revenue DESC, "user") AS INTEGER) AS rank,
  "user", revenue
FROM (SELECT province, "user", sum(total) AS revenue FROM {_LOCATED_ORDERS} GROUP BY ALL)
QUALIFY rank <= 3"""
REVENUE_COUNTERS = f"SELECT metric, key, sum(value) AS value FROM {_COUNTERS} GROUP BY ALL"
REJECTS_BY_HOUR = f"""SELECT topic, date_trunc('hour', {_utc('ts')}) AS hour, reject_reason AS reason,
  count(*) AS messages FROM {_VALIDATED} WHERE reject_reason IS NOT NULL GROUP BY ALL"""
COUNTER_SNAPSHOTS = f"""SELECT {_utc('batch_start')} AS batch_start, metric, key,
  sum(delta) OVER (PARTITION BY metric, key ORDER BY batch_start) AS value
FROM (SELECT {_batch('ts', 10)} AS batch_start, metric, key, sum(value) AS delta
      FROM {_COUNTERS} GROUP BY ALL)"""
ORDER_ARCHIVE = f"""SELECT topic, "partition", "offset", "user", ip_num, category, product, price,
  quantity, total, CAST(year({_utc('ts')}) AS INTEGER) AS year,
  CAST(month({_utc('ts')}) AS INTEGER) AS month, CAST(day({_utc('ts')}) AS INTEGER) AS day,
  CAST(hour({_utc('ts')}) AS INTEGER) AS hour FROM {_CLEAN}"""


# --- chat words -----------------------------------------------------------------

_WORDS = f"""(SELECT topic, "partition", "offset", ts, unnest(p) AS word,
  CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS position
  FROM (SELECT *, {_split('value', ' ')} AS p
        FROM (SELECT DISTINCT topic, "partition", "offset", ts, value FROM text_messages))
  WHERE p IS NOT NULL)"""

WORD_COUNTS = f"SELECT word, count(*) AS cnt FROM {_WORDS} GROUP BY ALL"
MESSAGE_WORDS = f'SELECT topic, "partition", "offset", position, word FROM {_WORDS}'
BATCH_WORD_COUNTS = f"""SELECT {_utc(_batch('ts', 10))} AS batch_start, word, count(*) AS cnt
FROM {_WORDS} GROUP BY ALL"""


# --- purchases -------------------------------------------------------------------

_PURCHASE_MESSAGES = 'SELECT DISTINCT topic, "partition", "offset", ts, value FROM purchase_messages'
_PURCHASES = f"""(SELECT topic, "partition", "offset", ts, p[1] AS "user", p[2] AS category,
  p[3] AS product, p[4] AS price, p[5] AS quantity
  FROM (SELECT *, {_split('value', ',')} AS p FROM ({_PURCHASE_MESSAGES})) WHERE len(p) >= 5)"""
_QUANTITY_NUMBER = ("CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+') "
                    "THEN try_cast(trim(quantity, ' ') AS BIGINT) END")

PURCHASE_RECORDS = f"""SELECT topic, "partition", "offset", "user", category, product, price, quantity
FROM {_PURCHASES}"""
PURCHASE_QUANTITIES = f"""SELECT "user", category, product, price,
  string_agg(quantity, '' ORDER BY "partition", "offset") AS quantity_concat,
  CAST(sum({_QUANTITY_NUMBER}) AS BIGINT) AS quantity_sum, count(*) AS messages
FROM {_PURCHASES} GROUP BY ALL"""
BATCH_PURCHASE_ROLLUP = f"""SELECT {_utc(_batch('ts', 20))} AS batch_start, "user", category, product, price,
  string_agg(quantity, '' ORDER BY "partition", "offset") AS quantity_concat,
  CAST(sum({_QUANTITY_NUMBER}) AS BIGINT) AS quantity_sum
FROM {_PURCHASES} GROUP BY ALL"""
PURCHASE_REJECTS = f"""SELECT topic, "partition", "offset", {_utc('ts')} AS ts, value
FROM (SELECT *, {_split('value', ',')} AS p FROM ({_PURCHASE_MESSAGES}))
WHERE value IS NULL OR len(p) < 5"""


# --- deliveries ------------------------------------------------------------------

_ALL_MESSAGES = """(SELECT topic, "partition", "offset", ts, value FROM order_messages
  UNION ALL SELECT topic, "partition", "offset", ts, value FROM purchase_messages
  UNION ALL SELECT topic, "partition", "offset", ts, value FROM text_messages)"""

REDELIVERY_REPORT = f"""SELECT topic, "partition", count(*) AS rows,
  count(DISTINCT "offset") AS messages, count(*) - count(DISTINCT "offset") AS repeats,
  min("offset") AS min_offset, max("offset") AS max_offset FROM {_ALL_MESSAGES} GROUP BY ALL"""
OFFSET_REPORT = f"""SELECT topic, {_utc(f"CASE WHEN topic = 'shop_events' THEN {_batch('ts', 20)} ELSE {_batch('ts', 10)} END")} AS batch_start,
  "partition", min("offset") AS from_offset, count(*) AS messages
FROM (SELECT DISTINCT topic, "partition", "offset", ts FROM {_ALL_MESSAGES}) GROUP BY ALL"""
LANDED_MESSAGES = f"""SELECT DISTINCT topic, "partition", "offset", {_utc('ts')} AS ts, value
FROM {_ALL_MESSAGES}"""


# --- usage, weights and profiles ---------------------------------------------------

_USAGE = f"""(SELECT log_date, p[1] AS mdn, CAST(p[13] AS BIGINT) AS duration, p[16] AS app_id
  FROM (SELECT log_date, {_split('value', '|')} AS p FROM usage_log)
  WHERE len(p) >= 16 AND regexp_full_match(p[13], '-?[0-9]+') AND try_cast(p[13] AS BIGINT) IS NOT NULL)"""
_KEPT = f"(SELECT * FROM {_USAGE} WHERE mdn <> '' AND regexp_full_match(app_id, '[0-9]+'))"
_TOTALS = f"""(SELECT mdn, app_id, CAST(sum(duration) AS BIGINT) AS total_duration, count(*) AS use_count
  FROM {_KEPT} GROUP BY ALL)"""
_WEIGHT_LINES = f"""(SELECT CAST(p[1] AS INTEGER) AS app_id, line_no,
  {', '.join(f"CAST(p[{i + 3}] AS DOUBLE) AS {n}" for i, n in enumerate(
      ['male', 'female', 'age1', 'age2', 'age3', 'age4', 'age5']))}
  FROM (SELECT line_no, {_split('value', '|')} AS p FROM app_weights)
  WHERE len(p) >= 9 AND regexp_full_match(p[1], '[0-9]+') AND try_cast(p[1] AS INTEGER) IS NOT NULL
    AND {' AND '.join(f"regexp_full_match(p[{i}], '{_DECIMAL}')" for i in range(3, 10))})"""
_WEIGHTS = f"""(SELECT app_id, male, female, age1, age2, age3, age4, age5, line_no FROM {_WEIGHT_LINES}
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY line_no DESC) = 1)"""
_QUALIFIERS = ["mdn", "male", "female", "age1", "age2", "age3", "age4", "age5"]
_CELLS = f"""(SELECT row_key, {', '.join(
    f"arg_max(value, cell_ts) FILTER (WHERE qualifier = '{q}') AS q_{q}" for q in _QUALIFIERS)}
  FROM profile_cells WHERE family = 'f1' GROUP BY row_key)"""
_GENDER_OK = f"({_finite('q_male')} IS NOT NULL AND {_finite('q_female')} IS NOT NULL)"
_AGES_OK = "(" + " AND ".join(f"{_finite(f'q_age{i}')} IS NOT NULL" for i in range(1, 6)) + ")"
_STORED = f"""(SELECT row_key AS mdn,
  CASE WHEN {_GENDER_OK} THEN {_finite('q_male')} ELSE 0.5 END AS male,
  CASE WHEN {_GENDER_OK} THEN {_finite('q_female')} ELSE 0.5 END AS female,
  {', '.join(f"CASE WHEN {_AGES_OK} THEN {_finite(f'q_age{i}')} ELSE 0.2 END AS age{i}" for i in range(1, 6))}
  FROM {_CELLS})"""
_LABELS = """(SELECT mdn, gender, age_band, source, updated_at FROM (
  SELECT mdn,
    CASE WHEN upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) IN ('M', 'F')
         THEN upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) END AS gender,
    CASE WHEN age_band BETWEEN 1 AND 5 THEN age_band END AS age_band, source, updated_at
  FROM subscriber_labels)
  QUALIFY row_number() OVER (PARTITION BY mdn ORDER BY updated_at DESC, gender ASC NULLS LAST,
                                                   age_band ASC NULLS LAST) = 1)"""
_ATTACHED = f"""(SELECT t.*, w.male, w.female, w.age1, w.age2, w.age3, w.age4, w.age5,
  w.app_id IS NOT NULL AS has_weights
  FROM {_TOTALS} t LEFT JOIN {_WEIGHTS} w ON try_cast(t.app_id AS BIGINT) = w.app_id)"""

USAGE_RECORDS = f"SELECT log_date, mdn, duration, app_id FROM {_USAGE}"
USAGE_TOTALS = f"SELECT mdn, app_id, total_duration, use_count FROM {_TOTALS}"
APP_WEIGHTS = f"SELECT * FROM {_WEIGHTS}"
STORED_PROFILES = f"SELECT * FROM {_STORED}"
USAGE_WITH_WEIGHTS = f"""SELECT mdn, app_id, total_duration, use_count, male, female, age1, age2,
  age3, age4, age5 FROM {_ATTACHED}"""
USER_APP_ORDER = f"""SELECT mdn,
  CAST(row_number() OVER (PARTITION BY mdn ORDER BY app_id DESC) AS INTEGER) AS position,
  app_id, total_duration, has_weights FROM {_ATTACHED}"""
NORMALIZED_PROFILES = f"""SELECT mdn,
  {', '.join(f"CASE WHEN male + female <> 0 THEN {g} / (male + female) ELSE {g} END AS {g}" for g in ['male', 'female'])},
  {', '.join(f"CASE WHEN age1 + age2 + age3 + age4 + age5 <> 0 THEN age{i} / (age1 + age2 + age3 + age4 + age5) ELSE age{i} END AS age{i}" for i in range(1, 6))}
FROM {_STORED}"""
PROFILE_USAGE_UNION = f"""SELECT 'profile' AS source, mdn, NULL AS app_id, NULL::BIGINT AS total_duration,
  NULL::BIGINT AS use_count, male, female, age1, age2, age3, age4, age5 FROM {_STORED}
UNION ALL
SELECT 'usage', mdn, app_id, total_duration, use_count, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM {_TOTALS}"""
TOP_APPS_BY_SUBSCRIBER = f"""SELECT mdn,
  CAST(row_number() OVER (PARTITION BY mdn ORDER BY total_duration DESC, app_id) AS INTEGER) AS rank,
  app_id, total_duration FROM {_TOTALS} QUALIFY rank <= 3"""
DAILY_ACTIVE_BY_APP = f"""SELECT log_date, try_cast(app_id AS BIGINT) AS app_id,
  count(DISTINCT mdn) AS subscribers, CAST(sum(duration) AS BIGINT) AS total_duration,
  count(*) AS records
FROM {_KEPT} WHERE try_cast(app_id AS BIGINT) IS NOT NULL GROUP BY ALL"""
PROFILE_LINE_VALIDATION = f"""SELECT p[1] AS mdn, {', '.join(f"{_finite(f'p[{i + 2}]')} AS {n}" for i, n in enumerate(_QUALIFIERS[1:]))}
FROM (SELECT {_split("concat_ws('|', " + ', '.join(f'q_{q}' for q in _QUALIFIERS) + ") || '|'", '|')} AS p
      FROM {_CELLS})
WHERE len(p) = 8 AND p[1] <> ''"""
CURRENT_LABELS = f"SELECT mdn, gender, age_band, source, {_utc('updated_at')} AS updated_at FROM {_LABELS}"
_LABELLED_USAGE = f"""(SELECT u.mdn, u.app_id, u.t, l.gender, l.age_band
  FROM (SELECT mdn, try_cast(app_id AS BIGINT) AS app_id, sum(duration) AS t FROM {_KEPT}
        WHERE try_cast(app_id AS BIGINT) IS NOT NULL GROUP BY ALL HAVING sum(duration) > 0) u
  JOIN {_LABELS} l USING (mdn) WHERE l.gender IS NOT NULL OR l.age_band IS NOT NULL)"""
WEIGHTS_FROM_LABELS = f"""SELECT app_id,
  sum(CASE WHEN gender = 'M' THEN t ELSE 0 END)::DOUBLE / sum(CASE WHEN gender IS NOT NULL THEN t END) AS male,
  1 - sum(CASE WHEN gender = 'M' THEN t ELSE 0 END)::DOUBLE / sum(CASE WHEN gender IS NOT NULL THEN t END) AS female,
  {', '.join(f"sum(CASE WHEN age_band = {i} THEN t ELSE 0 END)::DOUBLE / sum(CASE WHEN age_band IS NOT NULL THEN t END) AS age{i}" for i in range(1, 6))},
  count(DISTINCT mdn) AS labelled_users
FROM {_LABELLED_USAGE} GROUP BY app_id"""
LABEL_AGREEMENT = f"""SELECT l.gender, count(*) AS subscribers, avg(s.male) AS mean_male,
  avg(CASE WHEN l.gender = 'M' THEN (s.male > s.female)::INTEGER
           ELSE (s.female > s.male)::INTEGER END) AS agreement
FROM {_LABELS} l JOIN {_STORED} s USING (mdn) WHERE l.gender IS NOT NULL GROUP BY l.gender"""

_ACTIVE_DAYS = f"""(SELECT DISTINCT p[1] AS mdn, CAST(substr(p[4], 1, 10) AS DATE) AS day
  FROM (SELECT {_split('value', '|')} AS p FROM usage_log)
  WHERE len(p) >= 16 AND p[1] <> '' AND try_strptime(p[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(p[4], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))"""
SUBSCRIBER_RETENTION = f"""SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later,
  count(*) AS subscribers,
  count(*) / first_value(count(*)) OVER (PARTITION BY cohort_day ORDER BY day - cohort_day) AS share
FROM (SELECT *, min(day) OVER (PARTITION BY mdn) AS cohort_day FROM {_ACTIVE_DAYS}) GROUP BY cohort_day, day"""

_BOUGHT = f"""(SELECT DISTINCT "user", product FROM {_PURCHASES} WHERE "user" <> '' AND product <> '')"""
PRODUCTS_BOUGHT_TOGETHER = f"""SELECT product,
  CAST(row_number() OVER (PARTITION BY product ORDER BY buyers DESC, companion) AS INTEGER) AS rank,
  companion, buyers, buyers / (SELECT count(*) FROM {_BOUGHT} b WHERE b.product = pairs.product) AS share
FROM (SELECT a.product, b.product AS companion, count(*) AS buyers
      FROM {_BOUGHT} a JOIN {_BOUGHT} b ON a."user" = b."user" AND a.product <> b.product GROUP BY ALL) pairs
QUALIFY rank <= 5"""


# --- buyers, prices and audience ----------------------------------------------

_BUYERS = f"""(SELECT "user", max({_utc('ts')}) AS last_order, count(*) AS orders, round(sum(total), 2) AS revenue
  FROM {_CLEAN} GROUP BY "user")"""
BUYER_SEGMENTS = f"""SELECT *, {', '.join(
    f"1 + 5 * (rank() OVER (ORDER BY {value}) - 1) // count(*) OVER () AS {name}"
    for name, value in (("recency", "last_order"), ("frequency", "orders"), ("monetary", "revenue")))}
FROM {_BUYERS}"""

_PLACES = f"""(SELECT DISTINCT CAST(p[3] AS BIGINT) AS start_ip, CAST(p[4] AS BIGINT) AS end_ip, p[7] AS province,
  {_finite('p[14]')} AS lon, {_finite('p[15]')} AS lat
  FROM (SELECT {_split('value', '|')} AS p FROM ip_ranges)
  WHERE len(p) >= 7 AND regexp_full_match(p[3], '-?[0-9]+') AND regexp_full_match(p[4], '-?[0-9]+'))"""
_PLACED_ORDERS = f"""(SELECT c.*, r.province, r.lon, r.lat FROM {_CLEAN} c
  JOIN {_PLACES} r ON c.ip_num BETWEEN r.start_ip AND r.end_ip WHERE abs(r.lon) <= 180 AND abs(r.lat) <= 90)"""
_STEPS = f"""(SELECT *, lag(ts) OVER w AS previous_ts, lag(province) OVER w AS from_province,
    lag(lon) OVER w AS from_lon, lag(lat) OVER w AS from_lat
  FROM {_PLACED_ORDERS} WINDOW w AS (PARTITION BY "user" ORDER BY ts, topic, "partition", "offset"))"""
IMPOSSIBLE_TRAVEL = f"""SELECT topic, "partition", "offset", "user", {_utc('previous_ts')} AS previous_ts,
  {_utc('ts')} AS ts, from_province, province AS to_province, km
FROM (SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - from_lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(from_lat)) * pow(sin(radians(lon - from_lon) / 2), 2)))) AS km
      FROM {_STEPS} WHERE previous_ts IS NOT NULL)
WHERE km > 1000 * (epoch_us(ts) - epoch_us(previous_ts)) / 3600000000"""

PRODUCT_PRICE_HISTORY = f"""SELECT category, product,
  CAST(row_number() OVER (PARTITION BY category, product ORDER BY number) AS INTEGER) AS period, min(price) AS price,
  min({_utc('ts')}) AS valid_from, lead(min({_utc('ts')})) OVER (PARTITION BY category, product ORDER BY number) AS valid_to,
  count(*) AS orders
FROM (SELECT *, sum(changed) OVER (PARTITION BY category, product ORDER BY ts, topic, "partition", "offset") AS number
      FROM (SELECT *, CAST(price IS DISTINCT FROM lag(price) OVER
              (PARTITION BY category, product ORDER BY ts, topic, "partition", "offset") AS INTEGER) AS changed
            FROM {_CLEAN}))
GROUP BY category, product, number"""

_APP_USES = f"""(SELECT DISTINCT try_cast(p[16] AS BIGINT) AS app_id, p[1] AS mdn,
    try_strptime(p[4], '%Y-%m-%d %H:%M:%S') AS start_time, try_strptime(p[5], '%Y-%m-%d %H:%M:%S') AS end_time
  FROM (SELECT {_split('value', '|')} AS p FROM usage_log)
  WHERE len(p) >= 16 AND p[1] <> '' AND regexp_full_match(p[16], '[0-9]+') AND try_cast(p[16] AS BIGINT) IS NOT NULL
    AND length(p[4]) = 19 AND length(p[5]) = 19
    AND try_strptime(p[5], '%Y-%m-%d %H:%M:%S') > try_strptime(p[4], '%Y-%m-%d %H:%M:%S'))"""
PEAK_USERS_BY_APP = f"""WITH uses AS {_APP_USES},
moments AS (SELECT app_id, start_time AS moment FROM uses UNION SELECT app_id, end_time FROM uses),
users AS (SELECT m.app_id, m.moment, count(DISTINCT u.mdn) AS users FROM moments m
  LEFT JOIN uses u ON u.app_id = m.app_id AND u.start_time <= m.moment AND u.end_time > m.moment GROUP BY ALL),
peaks AS (SELECT app_id, users AS peak_users, moment AS peak_start FROM users
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY users DESC, moment) = 1)
SELECT app_id, peak_users, peak_start, (SELECT min(moment) FROM users
  WHERE users.app_id = peaks.app_id AND moment > peak_start AND users < peak_users) AS peak_end FROM peaks"""
