"""Reports on customers and what they buy: sessions, the way to an order, profiles, payments and related items."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import changes as C
from shoplens.operators import customers as K
from shoplens.operators import items as I
from shoplens.operators import replica as R
from shoplens.operators.posts import decode_posts, dedup_deliveries, event_records
from shoplens.operators.revenue import reconcile_payments as reconcile
from shoplens.plans.alerts import coupon_alert_index
from shoplens.plans.sql import IMAGES, POSTS
from shoplens.sources.checkpoints import materialize, work_path
from shoplens.sources.tables import read_app_log, read_binlog

PAYMENT_INFO = "payment_info"
#: Suggestions are learned from the events before this local day.
LEARNED_UNTIL = dt.date(2026, 3, 14)


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each user's profile with the time it was valid."""
    return K.profile_versions(C.user_images(read_binlog(spark, data_dir), distinct=True))


USER_PROFILE_HISTORY_SQL = f"""
WITH {IMAGES},
f AS (
  SELECT *, row_number() OVER w = 1 OR login_name IS DISTINCT FROM lag(login_name) OVER w
         OR user_level IS DISTINCT FROM lag(user_level) OVER w OR birthday IS DISTINCT FROM lag(birthday) OVER w
         OR gender IS DISTINCT FROM lag(gender) OVER w AS starts
  FROM ui WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seq, pos)
)
SELECT id, row_number() OVER w AS version, login_name, user_level, birthday, gender, executed_at AS valid_from,
       lead(executed_at) OVER w AS valid_to
FROM f WHERE starts WINDOW w AS (PARTITION BY id ORDER BY seq, pos)
"""


def app_sessions(spark: SparkSession, data_dir: str, pause_ms: int = K.SESSION_PAUSE_MS) -> DataFrame:
    """Each device's activity split at pauses of more than half an hour, with one row per session."""
    return K.app_sessions(decode_posts(dedup_deliveries(read_app_log(spark, data_dir))), pause_ms)


APP_SESSIONS_SQL = f"""
WITH {POSTS},
once AS (SELECT min(log_offset) AS log_offset FROM app_log GROUP BY received_at, logger_host, body),
q AS (SELECT p.*, type IS DISTINCT FROM 'startup' AS is_event FROM p JOIN once USING (log_offset) WHERE NOT malformed AND mid <> ''),
g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= 1800000 THEN 0 ELSE 1 END AS opens
  FROM q WINDOW w AS (PARTITION BY mid ORDER BY ts, log_offset)
),
s AS (SELECT *, sum(opens) OVER (PARTITION BY mid ORDER BY ts, log_offset) AS session_no FROM g)
SELECT mid, CAST(session_no AS BIGINT) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS posts,
       count(*) FILTER (WHERE NOT is_event) AS startups, count(*) FILTER (WHERE is_event AND evid = 'coupon') AS coupons,
       count(DISTINCT uid) FILTER (WHERE uid <> '') AS accounts,
       arg_min(pgid, (ts, log_offset)) FILTER (WHERE is_event AND pgid IS NOT NULL) AS entry_page,
       arg_max(npgid, (ts, log_offset)) FILTER (WHERE is_event AND npgid IS NOT NULL) AS exit_page
FROM s GROUP BY mid, session_no
"""


def purchase_funnel(spark: SparkSession, data_dir: str, days: int = K.FUNNEL_DAYS) -> DataFrame:
    """Per day of the first click on an item: how many accounts put it in the cart and ordered it within a week."""
    binlog = read_binlog(spark, data_dir)
    return K.purchase_funnel(event_records(decode_posts(read_app_log(spark, data_dir))), C.orders_table(binlog), C.lines_table(binlog), days)


PURCHASE_FUNNEL_SQL = f"""
WITH {POSTS}, {IMAGES},
e AS (SELECT uid, itemid, evid, ts FROM ev WHERE uid <> '' AND itemid <> ''),
c AS (SELECT uid, itemid, min(ts) AS t0 FROM e WHERE evid = 'clickItem' GROUP BY ALL),
k AS (
  SELECT c.uid, c.itemid, t0, min(e.ts) AS t1
  FROM c LEFT JOIN e ON e.uid = c.uid AND e.itemid = c.itemid AND evid = 'addCart' AND ts BETWEEN t0 AND t0 + 604800000
  GROUP BY ALL
),
b AS (SELECT user_id, sku_id, epoch_ms(create_local) - 28800000 AS ts FROM od JOIN orders o ON od.order_id = o.id),
r AS (SELECT k.*, EXISTS (SELECT 1 FROM b WHERE user_id = uid AND sku_id = itemid AND ts BETWEEN t1 AND t0 + 604800000) AS bought FROM k)
SELECT CAST(DATE '1970-01-01' + CAST((t0 + 28800000) // 86400000 AS INTEGER) AS DATE) AS log_date,
       count(*) AS clicked, count(t1) AS carted, count(*) FILTER (WHERE bought) AS ordered
FROM r GROUP BY 1
"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of items ordered together, with how much likelier that is than by chance."""
    return I.bought_together(C.lines_table(read_binlog(spark, data_dir)))


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {IMAGES},
k AS (SELECT DISTINCT order_id, sku_id FROM od WHERE order_id <> '' AND sku_id <> ''),
h AS (SELECT sku_id, count(*) AS n FROM k GROUP BY 1),
p AS (SELECT x.sku_id AS a, y.sku_id AS b, count(*) AS n FROM k x JOIN k y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY ALL)
SELECT a AS sku_a, b AS sku_b, p.n AS baskets, p.n / ha.n AS share_a, p.n / hb.n AS share_b,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM k) / (CAST(ha.n AS DOUBLE) * hb.n) AS lift
FROM p JOIN h ha ON ha.sku_id = a JOIN h hb ON hb.sku_id = b
"""


def coupon_abuse_orders(spark: SparkSession, data_dir: str, hours: int = K.REVIEW_HOURS) -> DataFrame:
    """Orders placed within a day after a coupon-abuse alert that names the buyer."""
    return K.orders_after_alerts(coupon_alert_index(spark, data_dir), C.orders_table(read_binlog(spark, data_dir)), hours)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its payments: settled, unpaid or different, and payments without an order."""
    log = read_binlog(spark, data_dir).where(F.col("table_name").isin(C.ORDER_INFO, PAYMENT_INFO))
    rows = materialize(R.current_rows(R.table_effects(R.changed_rows(log))), "orders_and_payments")
    return reconcile(rows.where(F.col("table_name") == C.ORDER_INFO), rows.where(F.col("table_name") == PAYMENT_INFO))


PAYMENT_RECONCILIATION_SQL = f"""
WITH {IMAGES},
e AS (
  SELECT table_name, CASE WHEN op = 'DELETE' THEN b['id'] ELSE a['id'] END AS id, CASE WHEN op <> 'DELETE' THEN a END AS a, seq, pos, 1 AS step
  FROM img WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
  UNION ALL
  SELECT table_name, b['id'], NULL, seq, pos, 0 FROM img WHERE op = 'UPDATE' AND a['id'] <> b['id']
),
l AS (SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC, pos DESC, step DESC) AS rn FROM e WHERE id IS NOT NULL),
o AS (SELECT id, a['order_status'] AS order_status, TRY_CAST(a['total_amount'] AS DECIMAL(18,2)) AS amount
      FROM l WHERE rn = 1 AND a IS NOT NULL AND table_name = 'order_info'),
p AS (SELECT a['order_id'] AS order_id, count(*) AS payments, CAST(sum(TRY_CAST(a['total_amount'] AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS paid
      FROM l WHERE rn = 1 AND a IS NOT NULL AND table_name = 'payment_info' AND a['order_id'] <> '' GROUP BY 1)
SELECT coalesce(o.id, p.order_id) AS order_id, order_status, amount AS order_amount, coalesce(payments, 0) AS payments, paid AS paid_amount,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN payments IS NULL THEN 'unpaid' WHEN paid = amount THEN 'settled' ELSE 'differs' END AS outcome
FROM o FULL OUTER JOIN p ON o.id = p.order_id
"""


def item_recommendations(spark: SparkSession, data_dir: str, until: dt.date = LEARNED_UNTIL, path: str | None = None) -> DataFrame:
    """Ten items to suggest to each account, learned from the events before a day.

    The fitted model is stored under ``path``, by default a new folder under the checkpoint root,
    and can be read again with ``operators.items.read_suggestions``.
    """
    events = event_records(decode_posts(read_app_log(spark, data_dir))).where(F.col("log_date") < F.lit(until))
    use = materialize(I.item_use(events), "item_use")
    return I.suggest(use, I.fit_suggestions(use, path or work_path(spark, "item_suggestions")))


def recommendation_quality(spark: SparkSession, data_dir: str, until: dt.date = LEARNED_UNTIL) -> DataFrame:
    """How many accounts later used one of their suggestions, beside the share that the popular items reach."""
    events = event_records(decode_posts(read_app_log(spark, data_dir)))
    before, later = (materialize(I.item_use(events.where(c)), "item_use") for c in (F.col("log_date") < F.lit(until), F.col("log_date") >= F.lit(until)))
    model = I.fit_suggestions(before, work_path(spark, "item_suggestions"))
    return I.suggestion_hits(I.suggest(before, model), before, model, later)
