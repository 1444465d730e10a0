"""Plain-SQL statements of what the warehouse jobs return, for checking them.

Each constant is standalone SQL (DuckDB dialect) over the source tables
registered as views under their own names. The staging statements restate the
join rules of ``starmart.operators.staging``; the report statements restate
each report over the accepted staged rows, which the warehouse laws say its
facts reproduce. Tests run these against the same tables and compare.
"""

from __future__ import annotations

from starmart.schemas import LIMITED_TEXT, MAX_TEXT, STAGING_SCHEMAS

PROFILE_TEXT = ("age_range", "learning_level", "gender", "reason", "area", "district")


def utc_day_columns(ts: str) -> str:
    day = f"CAST({ts} AT TIME ZONE 'UTC' AS DATE)"
    return (f"{day} AS full_day, CAST(year({day}) AS INTEGER) AS year, "
            f"CAST(month({day}) AS INTEGER) AS month, CAST(day({day}) AS INTEGER) AS day")


def _filled(expr: str, name: str) -> str:
    return f"coalesce({expr}, 'others') AS {name}"


def _profile(alias: str = "i") -> str:
    return ", ".join(_filled(f"{alias}.{c}", c) for c in PROFILE_TEXT)


def _flags(alias: str = "u") -> str:
    return f"{alias}.is_admin AS is_official, {alias}.is_anonymous AS is_anonymous"


def _post_text(alias: str = "s") -> str:
    texts = ("title", "event_date", "event_time", "event_location", "description")
    return ", ".join(_filled(f"{alias}.{c}", c) for c in texts) + f", {alias}.is_event"


def _with_profile(user_expr: str) -> str:
    return f"JOIN users u ON {user_expr} = u.id LEFT JOIN user_info i ON i.user_id = u.id"


STAGING_PRODUCT_SALES = f"""
SELECT p.name AS type, d.order_size AS size, d.unit_price, d.order_quantity AS quantity,
       {utc_day_columns('h.pay_date')}
FROM order_details d
JOIN products p ON d.product_id = p.id
JOIN order_history h ON d.order_history_id = h.id
"""

STAGING_PRODUCT_CUSTOMER = f"""
SELECT {_filled('p.name', 'type')}, d.order_size AS size, {utc_day_columns('h.pay_date')},
       {_flags()}, {_profile()}, u.id AS original_user_id
FROM order_details d
JOIN products p ON d.product_id = p.id
JOIN order_history h ON d.order_history_id = h.id
{_with_profile('h.user_id')}
"""


def product_event_sql(table: str, user_col: str, ts_col: str) -> str:
    return f"""
SELECT {_filled('p.name', 'type')}, CAST(0 AS DECIMAL(6,3)) AS size, {utc_day_columns('e.' + ts_col)},
       {_flags()}, {_profile()}, u.id AS original_user_id
FROM {table} e
JOIN products p ON e.product_id = p.id
{_with_profile('e.' + user_col)}
"""


STAGING_PRODUCT_VIEW = product_event_sql("product_views", "user_id", "view_begin")

STAGING_POST_CREATE = f"""
SELECT {_post_text()}, {utc_day_columns('s.created_at')}, {_flags()}, {_profile()},
       s.user_id AS original_user_id, s.id AS original_post_id
FROM posts s
{_with_profile('s.user_id')}
"""

STAGING_POST_TAG_USER = f"""
SELECT {_filled('t.tag', 'tag')}, {_post_text()}, {utc_day_columns('s.created_at')}, {_flags()},
       {_profile()}, s.user_id AS original_user_id, s.id AS original_post_id
FROM posts s
{_with_profile('s.user_id')}
JOIN post_tags pt ON pt.post_id = s.id
JOIN tags t ON t.id = pt.tag_id
"""


def post_event_sql(table: str, user_col: str, ts_col: str) -> str:
    return f"""
SELECT {_filled('t.tag', 'tag')}, {_post_text()}, {_flags()}, {_profile()},
       {utc_day_columns('e.' + ts_col)}, u.id AS original_user_id, s.id AS original_post_id
FROM {table} e
{_with_profile('e.' + user_col)}
JOIN posts s ON s.id = e.post_id
JOIN post_tags pt ON pt.post_id = s.id
JOIN tags t ON t.id = pt.tag_id
"""


STAGING_POST_VIEW = post_event_sql("post_views", "view_by_user_id", "view_begin")

STAGING_USER_ACCOUNT_REGISTER = f"""
SELECT {_flags()}, {_profile()}, {utc_day_columns('u.created_at')}, u.id AS original_user_id
FROM users u
LEFT JOIN user_info i ON i.user_id = u.id
"""


def login_sql(logins: str) -> str:
    """Login staging over a relation ``logins`` with columns (user_id, login_at)."""
    return f"""
SELECT {_flags()}, {_profile()}, {utc_day_columns('l.login_at')}, u.id AS original_user_id
FROM {logins} l
{_with_profile('l.user_id')}
"""


def accepted_sql(subject: str, staged_sql: str) -> str:
    """Staged rows of ``subject`` that the warehouse can store."""
    cols = set(STAGING_SCHEMAS[subject].fieldNames())
    checks = [f"coalesce(length({c}), 0) <= {MAX_TEXT}" for c in LIMITED_TEXT if c in cols]
    return f"SELECT * FROM ({staged_sql}) WHERE full_day IS NOT NULL AND " + " AND ".join(checks)


def rule_sql(subject: str, staged_sql: str) -> str:
    """(subject, rule) per rejected staged row of ``subject``."""
    cols = set(STAGING_SCHEMAS[subject].fieldNames())
    long = " OR ".join(f"coalesce(length({c}), 0) > {MAX_TEXT}" for c in LIMITED_TEXT if c in cols)
    return (f"SELECT '{subject}' AS subject, CASE WHEN full_day IS NULL THEN 'null_day' "
            f"WHEN {long} THEN 'too_long' END AS rule FROM ({staged_sql})")


DATE_PARTS = f"SELECT id, {utc_day_columns('pay_date')} FROM order_history"

FILL_UNKNOWN = f"SELECT user_id, {_profile('user_info')} FROM user_info"

OPERATIONAL_TABLE_READ = "SELECT post_id, view_by_user_id, view_begin FROM post_views"

TOP_VIEWED_POSTS = """
WITH v AS (SELECT post_id, count(*) AS views FROM post_views GROUP BY post_id)
SELECT CAST(row_number() OVER (ORDER BY v.views DESC, s.id) AS INTEGER) AS rank,
       s.id AS post_id, s.title, v.views
FROM v JOIN posts s ON s.id = v.post_id
ORDER BY v.views DESC, s.id
LIMIT 10
"""

SALES_FACTS_WITH_DIMENSIONS = accepted_sql("staging_product_sales", STAGING_PRODUCT_SALES)

SALES_BY_PRODUCT_DAY = f"""
SELECT full_day, type, CAST(count(*) AS BIGINT) AS order_lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(unit_price * quantity), 0) AS DECIMAL(38,2)) AS revenue
FROM ({SALES_FACTS_WITH_DIMENSIONS})
GROUP BY full_day, type
"""

REGISTRATIONS_BY_MONTH_AND_AREA = f"""
SELECT year, month, area, CAST(count(DISTINCT original_user_id) AS BIGINT) AS accounts
FROM ({accepted_sql('staging_user_account_register', STAGING_USER_ACCOUNT_REGISTER)})
GROUP BY year, month, area
"""

BUYER_PROFILE_MIX = f"""
SELECT age_range, learning_level, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(DISTINCT original_user_id) AS BIGINT) AS buyers
FROM ({accepted_sql('staging_product_customer', STAGING_PRODUCT_CUSTOMER)})
GROUP BY age_range, learning_level
"""


def _pk(rule: str, table: str, col: str) -> str:
    bad = "k IS NULL OR n > 1"
    return (f"SELECT '{rule}' AS rule, CAST(coalesce(sum(n) FILTER (WHERE {bad}), 0) AS BIGINT) "
            f"AS violations FROM (SELECT {col} AS k, count(*) AS n FROM {table} GROUP BY {col})")


def _fk(rule: str, table: str, col: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{rule}' AS rule, CAST(count(*) AS BIGINT) AS violations FROM {table} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})")


CONSTRAINT_CHECK = "\nUNION ALL\n".join([
    _pk("pk:users.id", "users", "id"),
    _pk("pk:products.id", "products", "id"),
    _pk("pk:order_history.id", "order_history", "id"),
    _pk("pk:posts.id", "posts", "id"),
    _pk("pk:tags.id", "tags", "id"),
    _pk("pk:players.id", "players", "id"),
    _pk("pk:score_submissions.seq", "score_submissions", "seq"),
    _pk("unique:players.username", "players", "username"),
    _pk("unique:players.player_name", "players", "player_name"),
    _fk("fk:user_info.user_id", "user_info", "user_id", "users", "id"),
    _fk("fk:order_history.user_id", "order_history", "user_id", "users", "id"),
    _fk("fk:product_views.user_id", "product_views", "user_id", "users", "id"),
    _fk("fk:posts.user_id", "posts", "user_id", "users", "id"),
    _fk("fk:post_views.view_by_user_id", "post_views", "view_by_user_id", "users", "id"),
    _fk("fk:order_details.order_history_id", "order_details", "order_history_id",
        "order_history", "id"),
    _fk("fk:order_details.product_id", "order_details", "product_id", "products", "id"),
    _fk("fk:product_views.product_id", "product_views", "product_id", "products", "id"),
    _fk("fk:post_tags.post_id", "post_tags", "post_id", "posts", "id"),
    _fk("fk:post_views.post_id", "post_views", "post_id", "posts", "id"),
    _fk("fk:post_tags.tag_id", "post_tags", "tag_id", "tags", "id"),
    _fk("fk:score_submissions.users_id", "score_submissions", "users_id", "players", "id"),
    "SELECT 'length:products.name' AS rule, CAST(count(*) FILTER (WHERE length(name) > 255) "
    "AS BIGINT) AS violations FROM products",
])

BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT d.order_history_id AS o, p.name
           FROM order_details d JOIN products p ON p.id = d.product_id
           WHERE d.order_history_id IS NOT NULL AND p.name IS NOT NULL),
     n AS (SELECT x.name AS type, y.name AS companion, count(*) AS orders_together
           FROM b x JOIN b y ON x.o = y.o AND x.name <> y.name GROUP BY ALL)
SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY orders_together DESC, companion)
                  AS INTEGER) AS position, companion, orders_together
FROM n QUALIFY position <= 5
"""

COHORT_RETENTION = """
WITH a AS (SELECT user_id AS u, pay_date AS ts FROM order_history
           UNION ALL SELECT user_id, view_begin FROM product_views
           UNION ALL SELECT view_by_user_id, view_begin FROM post_views),
     c AS (SELECT id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month FROM users
           WHERE created_at IS NOT NULL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, ts) AS INTEGER) AS months_after,
       (SELECT count(*) FROM c s WHERE s.cohort_month = c.cohort_month) AS cohort_size,
       count(DISTINCT u) AS active_users
FROM a JOIN c ON c.id = a.u
WHERE date_trunc('month', ts) >= cohort_month
GROUP BY 1, 2
"""

SALES_AFTER_VIEW_BY_PRODUCT = """
WITH s AS (SELECT p.name, o.user_id, o.pay_date FROM order_details d
           JOIN order_history o ON o.id = d.order_history_id
           JOIN products p ON p.id = d.product_id
           WHERE o.user_id IS NOT NULL AND o.pay_date IS NOT NULL AND p.name IS NOT NULL),
     v AS (SELECT p.name, w.user_id, w.view_begin FROM product_views w
           JOIN products p ON p.id = w.product_id WHERE w.view_begin IS NOT NULL)
SELECT s.name AS type, count(*) AS purchases, count(v.view_begin) AS viewed_before,
       avg(epoch_us(s.pay_date) - epoch_us(v.view_begin)) / 3600000000 AS mean_hours
FROM s ASOF LEFT JOIN v
  ON v.name = s.name AND v.user_id = s.user_id AND v.view_begin <= s.pay_date
GROUP BY s.name
"""

BROWSING_VISITS = """
WITH activity AS (
    SELECT user_id AS u, view_begin AS t, 1 AS a, 0 AS b, 0 AS c FROM product_views
    UNION ALL SELECT view_by_user_id, view_begin, 0, 1, 0 FROM post_views
    UNION ALL SELECT user_id, pay_date, 0, 0, 1 FROM order_history),
moments AS (
    SELECT u, t, sum(a) AS a, sum(b) AS b, sum(c) AS c FROM activity
    WHERE u IS NOT NULL AND t IS NOT NULL GROUP BY u, t),
marked AS (
    SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY u ORDER BY t) <= INTERVAL 30 MINUTE
                   THEN 0 ELSE 1 END AS begins FROM moments),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY u ORDER BY t) AS visit FROM marked)
SELECT u AS user_id, min(t) AS started_at, max(t) AS ended_at, CAST(sum(a) AS BIGINT)
    AS product_views, CAST(sum(b) AS BIGINT) AS post_views, CAST(sum(c) AS BIGINT) AS orders
FROM numbered GROUP BY u, visit
"""
