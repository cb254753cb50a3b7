"""DuckDB statements that state what the batch queries return.

Each constant is one DuckDB query over views named after the line tables
(``behavior_lines``, ``access_lines``, ``login_lines``, ``order_lines``). They
are written independently of the Spark plans (windows by expanding every
event, matches by joins, bursts by a recursive walk) and serve as checks of
them on small data; they are not meant to scale.
"""

from __future__ import annotations

# Trimming of every character up to U+0020 at both ends.
_TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
# Signed ASCII integers in range, else NULL.
_INT64 = "(CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS BIGINT) END)"
_INT32 = "(CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS INTEGER) END)"
# Whole epoch seconds a timestamp can hold (64-bit microseconds).
_EPOCH_OK = "({0} BETWEEN -9223372036854 AND 9223372036854)"


def _t(i: int) -> str:
    return _TRIM.format(f"f[{i}]")


BEHAVIOR_PARSED_CTE = f"""
behavior_split AS (
  SELECT seq, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM behavior_lines
),
behavior_typed AS (
  SELECT seq, line, len(f) AS n,
    {_INT64.format(_t(1))} AS user_id,
    {_INT64.format(_t(2))} AS item_id,
    {_INT32.format(_t(3))} AS category_id,
    {_t(4)} AS behavior,
    {_INT64.format(_t(5))} AS ts_s
  FROM behavior_split
),
behavior_parsed AS (
  SELECT *, CASE
    WHEN line IS NULL THEN 'null'
    WHEN n < 5 THEN 'fields'
    WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR ts_s IS NULL
      OR NOT {_EPOCH_OK.format('ts_s')} THEN 'number'
  END AS reason
  FROM behavior_typed
),
behavior_events AS (
  SELECT seq, user_id, item_id, category_id, behavior, to_timestamp(ts_s) AS ts
  FROM behavior_parsed WHERE reason IS NULL
),
page_view_events AS (
  SELECT * FROM behavior_events WHERE behavior = 'pv'
)"""

ACCESS_PARSED_CTE = f"""
access_split AS (
  SELECT seq, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM access_lines
),
access_typed AS (
  SELECT seq, line, len(f) AS n, {_t(1)} AS ip, {_t(2)} AS user_id, {_t(4)} AS time_text,
    {_t(6)} AS method, {_t(7)} AS url
  FROM access_split
),
access_parsed AS (
  SELECT *, CASE WHEN regexp_full_match(time_text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN timezone('UTC', try_strptime(time_text, '%d/%m/%Y:%H:%M:%S')) END AS ts
  FROM access_typed
),
access_checked AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null' WHEN n < 7 THEN 'fields' WHEN ts IS NULL THEN 'time' END AS reason
  FROM access_parsed
),
access_events AS (
  SELECT seq, ip, user_id, ts, method, url FROM access_checked WHERE reason IS NULL
)"""

LOGIN_PARSED_CTE = f"""
login_split AS (
  SELECT seq, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM login_lines
),
login_typed AS (
  SELECT seq, line, len(f) AS n,
    {_INT64.format(_t(1))} AS user_id,
    replace({_t(2)}, '"', '') AS ip,
    replace({_t(3)}, '"', '') AS event_type,
    {_INT64.format(_t(4))} AS ts_s
  FROM login_split
),
login_parsed AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null' WHEN n < 4 THEN 'fields'
    WHEN user_id IS NULL OR ts_s IS NULL OR NOT {_EPOCH_OK.format('ts_s')} THEN 'number' END AS reason
  FROM login_typed
),
login_events AS (
  SELECT seq, user_id, ip, event_type, to_timestamp(ts_s) AS ts FROM login_parsed WHERE reason IS NULL
)"""

ORDER_PARSED_CTE = f"""
order_split AS (
  SELECT seq, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM order_lines
),
order_typed AS (
  SELECT seq, line, len(f) AS n,
    {_INT64.format(_t(1))} AS order_id,
    {_t(2)} AS event_type,
    {_INT64.format(_t(3))} AS ts_s
  FROM order_split
),
order_parsed AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null' WHEN n < 3 THEN 'fields'
    WHEN order_id IS NULL OR ts_s IS NULL OR NOT {_EPOCH_OK.format('ts_s')} THEN 'number' END AS reason
  FROM order_typed
),
order_events AS (
  SELECT seq, order_id, event_type, to_timestamp(ts_s) AS ts FROM order_parsed WHERE reason IS NULL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


INGEST_BEHAVIOR_SQL = _with(BEHAVIOR_PARSED_CTE) + "SELECT * FROM behavior_events"
INGEST_ACCESS_LOG_SQL = _with(ACCESS_PARSED_CTE) + "SELECT * FROM access_events"
INGEST_LOGINS_SQL = _with(LOGIN_PARSED_CTE) + "SELECT * FROM login_events"
INGEST_ORDERS_SQL = _with(ORDER_PARSED_CTE) + "SELECT * FROM order_events"

BEHAVIOR_LINE_ERRORS_SQL = _with(BEHAVIOR_PARSED_CTE) + (
    "SELECT seq, line, reason FROM behavior_parsed WHERE reason IS NOT NULL"
)
ACCESS_LINE_ERRORS_SQL = _with(ACCESS_PARSED_CTE) + (
    "SELECT seq, line, reason FROM access_checked WHERE reason IS NOT NULL"
)
LOGIN_LINE_ERRORS_SQL = _with(LOGIN_PARSED_CTE) + (
    "SELECT seq, line, reason FROM login_parsed WHERE reason IS NOT NULL"
)
ORDER_LINE_ERRORS_SQL = _with(ORDER_PARSED_CTE) + (
    "SELECT seq, line, reason FROM order_parsed WHERE reason IS NOT NULL"
)

INGEST_ERROR_SUMMARY_SQL = _with(
    BEHAVIOR_PARSED_CTE, ACCESS_PARSED_CTE, LOGIN_PARSED_CTE, ORDER_PARSED_CTE
) + """
SELECT table_name, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid,
  count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS invalid,
  count(*) FILTER (WHERE line IS NULL)::BIGINT AS null_lines
FROM (
  SELECT 'behavior_lines' AS table_name, line, reason FROM behavior_parsed
  UNION ALL SELECT 'access_lines', line, reason FROM access_checked
  UNION ALL SELECT 'login_lines', line, reason FROM login_parsed
  UNION ALL SELECT 'order_lines', line, reason FROM order_parsed
) GROUP BY table_name
"""

PAGE_VIEWS_SQL = _with(BEHAVIOR_PARSED_CTE) + "SELECT * FROM page_view_events"

# Every page view in each of the 12 windows [end - 1 h, end) that hold it.
ITEM_WINDOWS_CTE = """
item_windows AS (
  SELECT item_id, to_timestamp(((epoch(ts)::BIGINT // 300) + k) * 300) AS window_end
  FROM page_view_events, range(1, 13) AS r(k)
),
item_counts AS (
  SELECT item_id, window_end, count(*)::BIGINT AS cnt FROM item_windows GROUP BY ALL
),
item_top AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::BIGINT AS rank,
    item_id, cnt
  FROM item_counts QUALIFY rank <= 3
)"""

ITEM_WINDOW_COUNTS_SQL = _with(BEHAVIOR_PARSED_CTE, ITEM_WINDOWS_CTE) + "SELECT * FROM item_counts"
HOT_ITEMS_SQL = _with(BEHAVIOR_PARSED_CTE, ITEM_WINDOWS_CTE) + "SELECT * FROM item_top"
HOT_ITEMS_REPORT_SQL = _with(BEHAVIOR_PARSED_CTE, ITEM_WINDOWS_CTE) + """
SELECT window_end,
  chr(10) || repeat('=', 27) || chr(10) || '时间:' || strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
  || string_agg('No' || rank || ':商品ID：' || item_id || '浏览量：' || cnt || chr(10), '' ORDER BY rank)
  || repeat('=', 47) AS report
FROM item_top GROUP BY window_end
"""
HOT_ITEM_RANK_HISTORY_SQL = _with(BEHAVIOR_PARSED_CTE, ITEM_WINDOWS_CTE) + """
SELECT item_id, count(*)::BIGINT AS windows_in_top, min(rank)::BIGINT AS best_rank,
  min(window_end) AS first_window_end, max(window_end) AS last_window_end, max(cnt)::BIGINT AS max_cnt
FROM item_top GROUP BY item_id
"""
ITEM_HOURLY_COUNTS_SQL = _with(BEHAVIOR_PARSED_CTE) + """
SELECT item_id, to_timestamp((epoch(ts)::BIGINT // 3600 + 1) * 3600) AS window_end, count(*)::BIGINT AS cnt
FROM page_view_events GROUP BY ALL
"""
ITEM_MEAN_EVENT_TIME_SQL = _with(BEHAVIOR_PARSED_CTE) + """
SELECT item_id, count(*)::BIGINT AS views,
  (sum(epoch(ts)::HUGEINT) // count(*))::DOUBLE AS mean_epoch_s
FROM page_view_events GROUP BY item_id
"""

# Every request in each of the 120 windows [end - 10 min, end) that hold it.
URL_WINDOWS_CTE = """
url_windows AS (
  SELECT url, to_timestamp(((epoch(ts)::BIGINT // 5) + k) * 5) AS window_end
  FROM access_events, range(1, 121) AS r(k)
),
url_counts AS (
  SELECT url, window_end, count(*)::BIGINT AS cnt FROM url_windows GROUP BY ALL
),
url_top AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url)::BIGINT AS rank,
    url, cnt
  FROM url_counts QUALIFY rank <= 5
)"""

URL_WINDOW_COUNTS_SQL = _with(ACCESS_PARSED_CTE, URL_WINDOWS_CTE) + "SELECT * FROM url_counts"
HOT_URLS_SQL = _with(ACCESS_PARSED_CTE, URL_WINDOWS_CTE) + "SELECT * FROM url_top"
HOT_URLS_REPORT_SQL = _with(ACCESS_PARSED_CTE, URL_WINDOWS_CTE) + """
SELECT window_end,
  chr(10) || repeat('=', 41) || chr(10) || '时间：' || strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
  || string_agg('No' || rank || ':URL=' || url || '流量：' || cnt || chr(10), '' ORDER BY rank)
  || repeat('=', 41) || chr(10) AS report
FROM url_top GROUP BY window_end
"""

LOGIN_RAPID_FAILURES_CTE = """
login_by_arrival AS (
  SELECT *, lag(event_type) OVER w AS prev_type, lag(ts) OVER w AS prev_ts
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY seq, ts)
),
rapid AS (
  SELECT seq, user_id, prev_ts AS first_fail_ts, ts AS last_fail_ts, '在2秒内连续两次登录失败。' AS message
  FROM login_by_arrival
  WHERE event_type = 'fail' AND prev_type = 'fail' AND epoch_us(ts) < epoch_us(prev_ts) + 2000000
)"""
LOGIN_RAPID_FAILURES_SQL = _with(LOGIN_PARSED_CTE, LOGIN_RAPID_FAILURES_CTE) + "SELECT * FROM rapid"

LOGIN_WARNING_SUMMARY_SQL = _with(LOGIN_PARSED_CTE, LOGIN_RAPID_FAILURES_CTE) + """
SELECT r.user_id, count(*)::BIGINT AS warnings,
  (SELECT count(DISTINCT ip) FROM login_events e WHERE e.user_id = r.user_id AND e.event_type = 'fail')::BIGINT AS distinct_ips,
  min(first_fail_ts) AS first_fail_ts, max(last_fail_ts) AS last_fail_ts
FROM rapid r GROUP BY r.user_id
"""

LOGIN_FAILURE_SEQUENCE_SQL = _with(LOGIN_PARSED_CTE) + """
, login_by_time AS (
  SELECT *, lag(event_type) OVER w AS prev_type, lag(ts) OVER w AS prev_ts
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT seq, user_id, prev_ts AS first_fail_ts, ts AS last_fail_ts, '最近2次登陆连续2次登陆失败' AS message
FROM login_by_time
WHERE event_type = 'fail' AND prev_type = 'fail' AND epoch_us(ts) - epoch_us(prev_ts) < 10000000
"""

# A walk over each user's events in (ts, seq) order, one step per event,
# carrying the open burst; closed bursts are emitted on the step that closes them.
LOGIN_FAILURE_BURSTS_SQL = "WITH RECURSIVE " + LOGIN_PARSED_CTE + """,
steps AS (
  SELECT user_id, seq, ts, epoch_us(ts) AS us, event_type = 'fail' AS f,
    row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn
  FROM login_events
),
walk(user_id, rn, n, fseq, fts, fus, lts, out_seq, out_fts, out_lts, out_n) AS (
  SELECT user_id, rn, CASE WHEN f THEN 1 ELSE 0 END, CASE WHEN f THEN seq END,
    CASE WHEN f THEN ts END, CASE WHEN f THEN us END, CASE WHEN f THEN ts END,
    NULL::BIGINT, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ, NULL::BIGINT
  FROM steps WHERE rn = 1
  UNION ALL
  SELECT s.user_id, s.rn,
    CASE WHEN NOT s.f THEN 0
         WHEN w.n > 0 AND s.us <= w.fus + 2000000 THEN w.n + 1
         ELSE 1 END,
    CASE WHEN NOT s.f THEN NULL WHEN w.n > 0 AND s.us <= w.fus + 2000000 THEN w.fseq ELSE s.seq END,
    CASE WHEN NOT s.f THEN NULL WHEN w.n > 0 AND s.us <= w.fus + 2000000 THEN w.fts ELSE s.ts END,
    CASE WHEN NOT s.f THEN NULL WHEN w.n > 0 AND s.us <= w.fus + 2000000 THEN w.fus ELSE s.us END,
    CASE WHEN NOT s.f THEN NULL ELSE s.ts END,
    CASE WHEN w.n >= 2 AND s.us > w.fus + 2000000 THEN w.fseq END,
    CASE WHEN w.n >= 2 AND s.us > w.fus + 2000000 THEN w.fts END,
    CASE WHEN w.n >= 2 AND s.us > w.fus + 2000000 THEN w.lts END,
    CASE WHEN w.n >= 2 AND s.us > w.fus + 2000000 THEN w.n END
  FROM walk w JOIN steps s ON s.user_id = w.user_id AND s.rn = w.rn + 1
),
closed AS (
  SELECT out_seq AS seq, user_id, out_fts AS first_fail_ts, out_lts AS last_fail_ts, out_n AS fail_count
  FROM walk WHERE out_n IS NOT NULL
  UNION ALL
  SELECT fseq, user_id, fts, lts, n FROM walk
  WHERE n >= 2 AND rn = (SELECT max(rn) FROM steps s WHERE s.user_id = walk.user_id)
)
SELECT seq, user_id, first_fail_ts, last_fail_ts, fail_count::BIGINT AS fail_count,
  '在2秒之内连续登录失败' || fail_count || '次。' AS message
FROM closed
"""

ORDER_PAYMENT_MATCH_CTE = """
creates AS (SELECT * FROM order_events WHERE event_type = 'create'),
pays AS (SELECT * FROM order_events WHERE event_type = 'pay'),
first_pay AS (
  SELECT c.seq AS create_seq, arg_min(p.ts, (p.ts, p.seq)) AS pay_ts
  FROM creates c JOIN pays p ON p.order_id = c.order_id AND (p.ts, p.seq) > (c.ts, c.seq)
  GROUP BY c.seq
),
matched AS (
  SELECT c.seq AS create_seq, c.order_id, c.ts AS create_ts,
    CASE WHEN epoch_us(fp.pay_ts) < epoch_us(c.ts) + 600000000 THEN fp.pay_ts END AS pay_ts,
    CASE WHEN epoch_us(fp.pay_ts) < epoch_us(c.ts) + 600000000 THEN 'paid' ELSE 'timeout' END AS status
  FROM creates c LEFT JOIN first_pay fp ON fp.create_seq = c.seq
),
match_result AS (
  SELECT *, CASE WHEN status = 'paid' THEN 'payed successfully' ELSE 'timeout' END AS message FROM matched
)"""
ORDER_PAYMENT_MATCH_SQL = _with(ORDER_PARSED_CTE, ORDER_PAYMENT_MATCH_CTE) + "SELECT * FROM match_result"
ORDERS_PAID_SQL = _with(ORDER_PARSED_CTE, ORDER_PAYMENT_MATCH_CTE) + (
    "SELECT * FROM match_result WHERE status = 'paid'"
)
ORDERS_TIMED_OUT_SQL = _with(ORDER_PARSED_CTE, ORDER_PAYMENT_MATCH_CTE) + (
    "SELECT * FROM match_result WHERE status = 'timeout'"
)
ORDER_TIMEOUT_RATE_HOURLY_SQL = _with(ORDER_PARSED_CTE, ORDER_PAYMENT_MATCH_CTE) + """
SELECT to_timestamp(epoch(create_ts)::BIGINT // 3600 * 3600) AS hour_start, count(*)::BIGINT AS creates,
  count(*) FILTER (WHERE status = 'paid')::BIGINT AS paid,
  count(*) FILTER (WHERE status = 'timeout')::BIGINT AS timed_out,
  (count(*) FILTER (WHERE status = 'timeout') / count(*))::DOUBLE AS timeout_share
FROM match_result GROUP BY ALL
"""


def _deadline_sql(in_time: str) -> str:
    return _with(ORDER_PARSED_CTE) + f"""
, firsts AS (
  SELECT order_id,
    arg_min(ts, (ts, seq)) FILTER (WHERE event_type = 'create') AS create_ts,
    min((ts, seq)) FILTER (WHERE event_type = 'create') AS create_key,
    min((ts, seq)) FILTER (WHERE event_type = 'pay') AS pay_key,
    arg_min(ts, (ts, seq)) FILTER (WHERE event_type = 'pay') AS first_pay_ts
  FROM order_events GROUP BY order_id
),
judged AS (
  SELECT order_id, create_ts,
    first_pay_ts IS NOT NULL AND {in_time} AS ok,
    first_pay_ts
  FROM firsts WHERE create_key IS NOT NULL AND (pay_key IS NULL OR pay_key > create_key)
)
SELECT order_id, create_ts, CASE WHEN ok THEN first_pay_ts END AS pay_ts,
  CASE WHEN ok THEN 'paid' ELSE 'timeout' END AS status,
  CASE WHEN ok THEN ' order payed successfully.' ELSE ' order timeout.' END AS message
FROM judged
"""


ORDER_DEADLINE_STATUS_SQL = _deadline_sql("epoch_us(first_pay_ts) <= epoch_us(create_ts) + 600000000")
ORDER_DEADLINE_STATUS_GRACE_SQL = _deadline_sql("epoch_us(first_pay_ts) <= epoch_us(create_ts) + 608000000")
ORDER_EVENTUALLY_PAID_SQL = _deadline_sql("TRUE")

LATE_LINES_SQL = _with(BEHAVIOR_PARSED_CTE, ACCESS_PARSED_CTE, LOGIN_PARSED_CTE, ORDER_PARSED_CTE) + """
, valid AS (
  SELECT 'behavior_lines' AS table_name, seq, ts, 1 AS d FROM behavior_events
  UNION ALL SELECT 'access_lines', seq, ts, 1 FROM access_events
  UNION ALL SELECT 'login_lines', seq, ts, 3 FROM login_events
  UNION ALL SELECT 'order_lines', seq, ts, 8 FROM order_events
),
marked AS (
  SELECT *, max(epoch_us(ts)) OVER (PARTITION BY table_name ORDER BY seq
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - d * 1000000 AS wm_us
  FROM valid
)
SELECT table_name, seq, ts, make_timestamptz(wm_us) AS watermark,
  ((wm_us - epoch_us(ts)) // 1000000)::BIGINT AS behind_s
FROM marked WHERE epoch_us(ts) <= wm_us
"""

BEHAVIOR_LINES_PUBLISH_SQL = """
SELECT seq, 'hotitems' AS topic, NULL::BLOB AS key, encode(line) AS value
FROM behavior_lines WHERE line IS NOT NULL
"""

_HOUR_WINDOWS = "to_timestamp((epoch_us(ts) // 300000000 + i) * 300) AS window_end"
CATEGORY_WINDOW_COUNTS_SQL = _with(BEHAVIOR_PARSED_CTE) + f"""
SELECT category_id, {_HOUR_WINDOWS}, count(*)::BIGINT AS cnt
FROM page_view_events, range(1, 13) r(i) GROUP BY ALL
"""
VISITORS_HOURLY_SQL = _with(BEHAVIOR_PARSED_CTE) + """,
visits AS (SELECT *, to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start FROM page_view_events)
SELECT hour_start, count(*)::BIGINT AS page_views, count(DISTINCT user_id)::BIGINT AS visitors,
  count(DISTINCT user_id) FILTER (NOT EXISTS (
    SELECT 1 FROM visits e WHERE e.user_id = v.user_id AND e.hour_start < v.hour_start))::BIGINT AS new_visitors
FROM visits v GROUP BY hour_start
"""
LOGIN_FAILURES_BY_ADDRESS_SQL = _with(LOGIN_PARSED_CTE) + f""",
placed AS (
  SELECT ip, user_id, {_HOUR_WINDOWS} FROM login_events, range(1, 13) r(i) WHERE event_type = 'fail'),
spread AS (SELECT user_id, window_end, count(DISTINCT ip) AS ips FROM placed GROUP BY ALL)
SELECT ip, window_end, count(*)::BIGINT AS failures, count(DISTINCT user_id)::BIGINT AS accounts,
  max(ips)::BIGINT AS max_account_ips
FROM placed JOIN spread USING (user_id, window_end) GROUP BY ip, window_end
"""

PAYMENT_EXCEPTIONS_SQL = _with(ORDER_PARSED_CTE) + """,
once AS (
  SELECT min(seq) AS seq, order_id, event_type, ts FROM order_events
  WHERE event_type IN ('create', 'pay') GROUP BY order_id, event_type, ts
),
settled AS (
  SELECT p.seq, p.order_id, p.ts, count(c.seq) AS creates,
    arg_max(c.ts, (c.ts, c.seq)) FILTER (WHERE (c.ts, c.seq) < (p.ts, p.seq)) AS create_ts,
    arg_max(c.seq, (c.ts, c.seq)) FILTER (WHERE (c.ts, c.seq) < (p.ts, p.seq)) AS create_seq
  FROM once p LEFT JOIN once c ON c.order_id = p.order_id AND c.event_type = 'create'
  WHERE p.event_type = 'pay' GROUP BY p.seq, p.order_id, p.ts
),
repeated AS (
  SELECT DISTINCT s.seq FROM settled s JOIN once q ON q.order_id = s.order_id AND q.event_type = 'pay'
  WHERE (q.ts, q.seq) > (s.create_ts, s.create_seq) AND (q.ts, q.seq) < (s.ts, s.seq) AND s.create_ts IS NOT NULL
)
SELECT seq, order_id, ts AS pay_ts, create_ts, CASE WHEN creates = 0 THEN 'no create'
  WHEN create_ts IS NULL THEN 'before create' WHEN seq IN (FROM repeated) THEN 'repeat'
  WHEN epoch_us(ts) - epoch_us(create_ts) >= 600000000 THEN 'late' END AS reason
FROM settled WHERE reason IS NOT NULL
"""
LOGIN_BREACH_ALERTS_SQL = _with(LOGIN_PARSED_CTE) + """,
ordered AS (
  SELECT *, row_number() OVER w AS rn,
    coalesce(event_type = 'fail' AND epoch_us(lead(ts) OVER w) - epoch_us(ts) < 10000000, false) AS leads_on
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
),
stopped AS (
  SELECT *, coalesce(max(CASE WHEN NOT leads_on THEN rn END) OVER (
    PARTITION BY user_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stop
  FROM ordered
)
SELECT s.seq, s.user_id, s.ip, s.ts AS success_ts, min(f.ts) AS first_fail_ts, count(*)::BIGINT AS fail_count,
  count(DISTINCT f.ip)::BIGINT AS fail_ips
FROM stopped s JOIN ordered f ON f.user_id = s.user_id AND f.rn > s.stop AND f.rn < s.rn
WHERE s.event_type = 'success' GROUP BY s.seq, s.user_id, s.ip, s.ts HAVING count(*) >= 2
"""
SHOPPER_SESSIONS_SQL = _with(BEHAVIOR_PARSED_CTE) + """,
gaps AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) > 1800000000, true) AS starts
  FROM behavior_events
),
visits AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS events,
  count(*) FILTER (behavior = 'pv')::BIGINT AS page_views, count(*) FILTER (behavior = 'cart')::BIGINT AS carts,
  count(*) FILTER (behavior = 'buy')::BIGINT AS buys, count(DISTINCT item_id)::BIGINT AS items
FROM visits GROUP BY user_id, visit
"""
HOT_ITEMS_CORRECTIONS_SQL = _with(BEHAVIOR_PARSED_CTE, ITEM_WINDOWS_CTE) + f""",
seen AS (
  SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM behavior_events
),
placed AS (SELECT item_id, latest, {_HOUR_WINDOWS} FROM seen, range(1, 13) r(i) WHERE behavior = 'pv'),
in_time AS (
  SELECT item_id, window_end, count(*)::BIGINT AS n FROM placed
  WHERE latest IS NULL OR epoch_us(window_end) > latest - 1000000 GROUP BY ALL
),
published AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, item_id)::BIGINT AS rank
  FROM in_time QUALIFY rank <= 3
)
SELECT t.window_end, t.rank, p.item_id AS published_item_id, p.n AS published_cnt, t.item_id, t.cnt
FROM item_top t LEFT JOIN published p ON p.window_end = t.window_end AND p.rank = t.rank
WHERE p.item_id IS DISTINCT FROM t.item_id OR p.n IS DISTINCT FROM t.cnt
"""
# Topic records, each once, numbered in the order in which the topic stored them.
LOGIN_RECORDS_CTE = """
fetched AS (
  SELECT * FROM login_records
  QUALIFY row_number() OVER (PARTITION BY topic_partition, topic_offset ORDER BY fetch_seq) = 1
),
login_lines AS (
  SELECT *, row_number() OVER (ORDER BY stored_at, topic_partition, topic_offset) AS seq FROM fetched
)"""
LOGIN_TOPIC_REPLAY_SQL = _with(LOGIN_RECORDS_CTE, LOGIN_PARSED_CTE, LOGIN_RAPID_FAILURES_CTE) + """
SELECT topic_partition, topic_offset, user_id, first_fail_ts, last_fail_ts, message
FROM rapid JOIN login_lines USING (seq)
"""
LOGIN_TOPIC_REKEY_SQL = _with(LOGIN_RECORDS_CTE, LOGIN_PARSED_CTE) + """
SELECT topic_partition, topic_offset, 'logins_by_user' AS topic, encode(p.user_id::VARCHAR) AS key, encode(l.line) AS value
FROM login_parsed p JOIN login_lines l USING (seq) WHERE reason IS NULL
"""

# The log has no empty messages; its lines are numbered from 1.
LOGIN_LOG_TAIL_SQL = _with(
    """
login_lines AS (
  SELECT row_number() OVER (ORDER BY seq) AS seq, line FROM main.login_lines WHERE line IS NOT NULL
)""", LOGIN_PARSED_CTE, LOGIN_RAPID_FAILURES_CTE) + "SELECT seq AS line_no, * EXCLUDE (seq) FROM rapid"

ORDER_RESULTS_PUBLISH_SQL = _with(ORDER_PARSED_CTE, ORDER_PAYMENT_MATCH_CTE) + """
SELECT create_seq, 'order_results' AS topic, encode(order_id::VARCHAR) AS key, encode(order_id || ',' || message) AS value
FROM match_result
"""

CATEGORY_FUNNEL_SQL = _with(BEHAVIOR_PARSED_CTE) + """,
views AS (SELECT category_id, user_id, min(ts) AS viewed FROM page_view_events GROUP BY ALL),
carts AS (
  SELECT category_id, user_id, min(ts) AS put FROM views JOIN behavior_events USING (category_id, user_id)
  WHERE behavior = 'cart' AND ts >= viewed GROUP BY ALL
),
buys AS (
  SELECT category_id, user_id, max(ts) AS bought FROM views JOIN behavior_events USING (category_id, user_id)
  WHERE behavior = 'buy' AND ts >= viewed GROUP BY ALL
)
SELECT category_id, count(*) AS viewers, count(put) AS carters, count(bought) AS buyers,
  count(*) FILTER (bought >= put) AS cart_buyers
FROM views LEFT JOIN carts USING (category_id, user_id) LEFT JOIN buys USING (category_id, user_id) GROUP BY category_id
"""

PAGE_FLOW_SQL = _with(ACCESS_PARSED_CTE) + """,
placed AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000, true) AS starts,
    coalesce(epoch_us(lead(ts) OVER w) - epoch_us(ts) > 1800000000, true) AS ends, lead(url) OVER w AS following
  FROM access_events WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)
),
steps AS (SELECT url, following, count(*) AS n FROM placed WHERE NOT ends AND following <> url GROUP BY ALL),
likely AS (SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY url ORDER BY n DESC, following) = 1)
SELECT url, count(*) AS requests, count(*) FILTER (starts) AS entries, count(*) FILTER (ends) AS exits,
  any_value(l.following) AS next_url, coalesce(any_value(l.n), 0) AS next_cnt
FROM placed LEFT JOIN likely l USING (url) GROUP BY url
"""

BREACH_FOLLOWUP_REQUESTS_SQL = _with(ACCESS_PARSED_CTE) + f""",
alerts AS ({LOGIN_BREACH_ALERTS_SQL})
SELECT r.seq, r.ip, r.ts, r.method, r.url, a.seq AS breach_seq, a.user_id, a.success_ts
FROM access_events r JOIN alerts a ON a.ip = r.ip AND r.ip <> ''
  AND epoch_us(r.ts) >= epoch_us(a.success_ts) AND epoch_us(r.ts) < epoch_us(a.success_ts) + 3600000000
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY a.success_ts DESC, a.seq DESC) = 1
"""

ORACLE_SQL = {
    "category_funnel": CATEGORY_FUNNEL_SQL,
    "page_flow": PAGE_FLOW_SQL,
    "breach_followup_requests": BREACH_FOLLOWUP_REQUESTS_SQL,
    "payment_exceptions": PAYMENT_EXCEPTIONS_SQL,
    "login_breach_alerts": LOGIN_BREACH_ALERTS_SQL,
    "shopper_sessions": SHOPPER_SESSIONS_SQL,
    "hot_items_corrections": HOT_ITEMS_CORRECTIONS_SQL,
    "category_window_counts": CATEGORY_WINDOW_COUNTS_SQL,
    "visitors_hourly": VISITORS_HOURLY_SQL,
    "login_failures_by_address": LOGIN_FAILURES_BY_ADDRESS_SQL,
    "ingest_behavior": INGEST_BEHAVIOR_SQL,
    "ingest_access_log": INGEST_ACCESS_LOG_SQL,
    "ingest_logins": INGEST_LOGINS_SQL,
    "ingest_orders": INGEST_ORDERS_SQL,
    "behavior_line_errors": BEHAVIOR_LINE_ERRORS_SQL,
    "access_line_errors": ACCESS_LINE_ERRORS_SQL,
    "login_line_errors": LOGIN_LINE_ERRORS_SQL,
    "order_line_errors": ORDER_LINE_ERRORS_SQL,
    "ingest_error_summary": INGEST_ERROR_SUMMARY_SQL,
    "page_views": PAGE_VIEWS_SQL,
    "item_window_counts": ITEM_WINDOW_COUNTS_SQL,
    "item_hourly_counts": ITEM_HOURLY_COUNTS_SQL,
    "item_mean_event_time": ITEM_MEAN_EVENT_TIME_SQL,
    "hot_items": HOT_ITEMS_SQL,
    "hot_items_report": HOT_ITEMS_REPORT_SQL,
    "hot_item_rank_history": HOT_ITEM_RANK_HISTORY_SQL,
    "url_window_counts": URL_WINDOW_COUNTS_SQL,
    "hot_urls": HOT_URLS_SQL,
    "hot_urls_report": HOT_URLS_REPORT_SQL,
    "login_rapid_failures": LOGIN_RAPID_FAILURES_SQL,
    "login_warning_summary": LOGIN_WARNING_SUMMARY_SQL,
    "login_failure_sequence": LOGIN_FAILURE_SEQUENCE_SQL,
    "login_failure_bursts": LOGIN_FAILURE_BURSTS_SQL,
    "order_payment_match": ORDER_PAYMENT_MATCH_SQL,
    "orders_paid": ORDERS_PAID_SQL,
    "orders_timed_out": ORDERS_TIMED_OUT_SQL,
    "order_timeout_rate_hourly": ORDER_TIMEOUT_RATE_HOURLY_SQL,
    "order_deadline_status": ORDER_DEADLINE_STATUS_SQL,
    "order_deadline_status_grace": ORDER_DEADLINE_STATUS_GRACE_SQL,
    "order_eventually_paid": ORDER_EVENTUALLY_PAID_SQL,
    "late_lines": LATE_LINES_SQL,
    "behavior_lines_publish": BEHAVIOR_LINES_PUBLISH_SQL,
}
