"""Reports on where customers come from and who they are."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.defaults import AGE_AS_OF
from shoplens.operators import attribution as A
from shoplens.operators import changes as C
from shoplens.operators import segments as G
from shoplens.operators.posts import decode_posts, dedup_deliveries, startup_records
from shoplens.plans.sql import IMAGES, POSTS
from shoplens.sources.checkpoints import materialize, work_path
from shoplens.sources.tables import read_app_log, read_binlog


def order_attribution(spark: SparkSession, data_dir: str, days: int = A.ATTRIBUTION_DAYS, path: str | None = None) -> DataFrame:
    """Credits every order to the app channel that last brought its buyer.

    What each channel earned per day is stored under ``path``, one folder per day, by default
    in a new folder under the checkpoint root.
    """
    launches = startup_records(decode_posts(read_app_log(spark, data_dir)))
    found = materialize(A.attribute_orders(launches, C.orders_table(read_binlog(spark, data_dir)), days), "attributed_orders")
    A.channel_earnings(found).write.partitionBy("create_date").parquet(path or work_path(spark, "channel_earnings"))
    return found


ORDER_ATTRIBUTION_SQL = f"""
WITH {POSTS}, {IMAGES},
o AS (SELECT *, epoch_ms(create_local) - 28800000 AS placed FROM orders),
l AS (
  SELECT o.id, su.*, row_number() OVER (PARTITION BY o.id ORDER BY su.ts DESC, log_offset) AS rn
  FROM o JOIN su ON su.uid = o.user_id AND su.uid <> '' AND su.ts BETWEEN placed - 604800000 AND placed
)
SELECT o.id AS order_id, CAST(create_local AS DATE) AS create_date, user_id, TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       ch, vs, mid, (placed - ts) // 1000 AS wait_s
FROM o LEFT JOIN l ON l.id = o.id AND rn = 1
"""


def identify_visitors(spark: SparkSession, data_dir: str, hours: int = A.VISITOR_HOURS) -> DataFrame:
    """Every app post with its account or, if sent without login, the account that most likely used the device."""
    return A.identify_visitors(decode_posts(dedup_deliveries(read_app_log(spark, data_dir))), hours)


IDENTIFY_VISITORS_SQL = f"""
WITH {POSTS},
once AS (SELECT min(log_offset) AS log_offset FROM app_log GROUP BY received_at, logger_host, body),
q AS (SELECT log_offset, mid, nullif(uid, '') AS uid, ts FROM p JOIN once USING (log_offset) WHERE NOT malformed AND mid <> ''),
n AS (
  SELECT q.log_offset, o.uid, abs(o.ts - q.ts) AS gap_ms,
         row_number() OVER (PARTITION BY q.log_offset ORDER BY abs(o.ts - q.ts), o.ts, o.log_offset) AS rn
  FROM q JOIN q o ON q.mid = o.mid AND q.uid IS NULL AND o.uid IS NOT NULL AND abs(o.ts - q.ts) <= 86400000
)
SELECT q.log_offset, mid, coalesce(q.uid, n.uid) AS uid,
       CASE WHEN q.uid IS NOT NULL THEN 'own' WHEN n.uid IS NOT NULL THEN 'device' ELSE 'none' END AS origin, gap_ms
FROM q LEFT JOIN n ON n.log_offset = q.log_offset AND rn = 1
"""


def customer_segments(spark: SparkSession, data_dir: str, as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Scores every buyer by how recently, how often and for how much they ordered."""
    return G.customer_segments(C.orders_table(read_binlog(spark, data_dir)), as_of)


CUSTOMER_SEGMENTS_SQL = f"""
WITH {IMAGES},
b AS (
  SELECT user_id, date_diff('day', max(CAST(create_local AS DATE)), DATE '2026-03-15') AS recency_days, count(*) AS orders,
         sum(coalesce(TRY_CAST(total_amount AS DECIMAL(18,2)), 0)) AS amount
  FROM orders WHERE user_id <> '' AND create_local < DATE '2026-03-15' GROUP BY 1
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS orders_score,
       1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS amount_score
FROM b
"""
