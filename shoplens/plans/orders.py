"""Reports over the database change log: orders, lines, users and sale details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.defaults import AGE_AS_OF, LATE_ORDER_DELAY_SECONDS, ORDER_LINE_JOIN_SECONDS
from shoplens.operators import changes as C
from shoplens.operators import quality as Q
from shoplens.operators import replica
from shoplens.operators import revenue as R
from shoplens.operators import sales as S
from shoplens.operators.ranking import top_per_group
from shoplens.operators.sketches import approx_amount_quantiles
from shoplens.plans.sql import IMAGES, MASK_PHONE, POSTS, SALE_DETAILS
from shoplens.sources.tables import read_binlog


def route_db_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribed changes flattened to one JSON record per changed row, with the topic to publish to."""
    return C.route_changes(read_binlog(spark, data_dir))


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order insert image, typed, with the reason when it cannot be used."""
    decoded = C.decode_orders(C.order_images(read_binlog(spark, data_dir), distinct=True))
    return decoded.select(
        "seq", "pos", "id", "user_id", "consignee_tel", "total_amount", "create_time", "create_date", "create_hour", "error"
    )


PARSE_ORDERS_SQL = f"""
WITH {IMAGES}
SELECT seq, pos, id, user_id, {MASK_PHONE.format(col="consignee_tel")} AS consignee_tel,
       TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount, create_time, CAST(create_local AS DATE) AS create_date,
       CAST(hour(create_local) AS VARCHAR) AS create_hour,
       CASE WHEN create_local IS NULL THEN 'bad_create_time' END AS error
FROM oi
"""


def parse_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order-line insert image, typed."""
    decoded = C.decode_details(C.detail_images(read_binlog(spark, data_dir), distinct=True))
    return decoded.select("seq", "pos", *C.DETAIL_COLUMNS, "price", "quantity", "executed_at")


PARSE_ORDER_DETAILS_SQL = f"""
WITH {IMAGES}
SELECT seq, pos, a['id'] AS id, a['order_id'] AS order_id, a['sku_id'] AS sku_id, a['sku_name'] AS sku_name,
       a['img_url'] AS img_url, a['order_price'] AS order_price, a['sku_num'] AS sku_num,
       TRY_CAST(a['order_price'] AS DECIMAL(18,2)) AS price, TRY_CAST(a['sku_num'] AS INTEGER) AS quantity, executed_at
FROM img WHERE table_name = 'order_detail' AND op = 'INSERT'
"""


def parse_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user insert or update image reduced to the five kept fields."""
    return C.user_images(read_binlog(spark, data_dir), distinct=True).select(
        "seq", "pos", "op", *C.USER_KEPT_COLUMNS
    )


PARSE_USERS_SQL = f"WITH {IMAGES} SELECT seq, pos, op, id, login_name, user_level, birthday, gender FROM ui"


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.orders_table(read_binlog(spark, data_dir))


def orders_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table: latest insert per order id, typed, phone masked, with local date and hour."""
    return C.order_records(orders(spark, data_dir))


ORDERS_TABLE_LOAD_SQL = f"""
WITH {IMAGES}
SELECT id, consignee, {MASK_PHONE.format(col="consignee_tel")} AS consignee_tel,
       TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount, order_status, user_id, payment_way, delivery_address,
       order_comment, out_trade_no, trade_body, create_time, operate_time, expire_time, tracking_no, parent_order_id,
       img_url, province_id, CAST(create_local AS DATE) AS create_date, CAST(hour(create_local) AS VARCHAR) AS create_hour
FROM orders
"""


def user_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current profile."""
    return C.user_dimension(C.user_images(read_binlog(spark, data_dir)))


USER_DIMENSION_LOAD_SQL = f"""
WITH {IMAGES}
SELECT id, arg_max_null(login_name, (seq, pos)) AS login_name, arg_max_null(user_level, (seq, pos)) AS user_level,
       arg_max_null(birthday, (seq, pos)) AS birthday, arg_max_null(gender, (seq, pos)) AS gender
FROM ui WHERE id IS NOT NULL GROUP BY id
"""


def gmv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value and count per local creation day."""
    return R.gmv_daily(orders(spark, data_dir))


GMV_DAILY_SQL = f"""
WITH {IMAGES}
SELECT CAST(create_local AS DATE) AS create_date, CAST(sum(TRY_CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS gmv,
       count(*) AS orders
FROM orders GROUP BY 1
"""


def gmv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value and count per local creation day and hour."""
    return R.gmv_hourly(orders(spark, data_dir))


GMV_HOURLY_SQL = f"""
WITH {IMAGES}
SELECT CAST(create_local AS DATE) AS create_date, CAST(hour(create_local) AS VARCHAR) AS create_hour,
       CAST(sum(TRY_CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS gmv, count(*) AS orders
FROM orders GROUP BY 1, 2
"""


def gmv_by_province_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value, count and distinct buyers per day and province."""
    return R.gmv_by_province_daily(orders(spark, data_dir))


GMV_BY_PROVINCE_DAILY_SQL = f"""
WITH {IMAGES}
SELECT CAST(create_local AS DATE) AS create_date, province_id,
       CAST(sum(TRY_CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS gmv, count(*) AS orders,
       count(DISTINCT user_id) AS buyers
FROM orders GROUP BY 1, 2
"""


def late_order_report(spark: SparkSession, data_dir: str, delay_seconds: int = LATE_ORDER_DELAY_SECONDS) -> DataFrame:
    """Orders that reached the log more than ``delay_seconds`` after creation, per creation hour."""
    return R.late_order_report(orders(spark, data_dir), delay_seconds)


LATE_ORDER_REPORT_SQL = f"""
WITH {IMAGES},
l AS (
  SELECT CAST(create_local AS DATE) AS create_date, CAST(hour(create_local) AS VARCHAR) AS create_hour,
         epoch_us(executed_at) // 1000000 - (CAST(epoch(create_local) AS BIGINT) - 28800) AS lag_s,
         TRY_CAST(total_amount AS DECIMAL(18,2)) AS amount
  FROM orders
)
SELECT create_date, create_hour, count(*) AS orders, count(*) FILTER (WHERE lag_s > 300) AS late_orders,
       CAST(sum(amount) FILTER (WHERE lag_s > 300) AS DOUBLE) AS late_gmv, max(lag_s) AS max_lag_s
FROM l GROUP BY 1, 2
"""


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-amount quartiles and the 90th and 99th percentiles per day."""
    return approx_amount_quantiles(orders(spark, data_dir))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.lines_table(read_binlog(spark, data_dir))


def pair_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and lines paired by order id, exposing lines without orders and orders without lines."""
    binlog = read_binlog(spark, data_dir)
    return S.pair_orders(C.orders_table(binlog), C.lines_table(binlog))


PAIR_ORDERS_SQL = f"""
WITH {IMAGES}
SELECT coalesce(od.order_id, orders.id) AS order_id, od.id AS order_detail_id,
       CASE WHEN od.id IS NOT NULL AND orders.id IS NOT NULL THEN 'matched'
            WHEN od.id IS NOT NULL THEN 'line_only' ELSE 'order_only' END AS status,
       CASE WHEN od.id IS NOT NULL AND orders.id IS NOT NULL
            THEN CAST(trunc((epoch_us(od.executed_at) - epoch_us(orders.executed_at)) / 1000000) AS BIGINT) END AS gap_s
FROM od FULL OUTER JOIN orders ON od.order_id = orders.id
"""


def sale_details(spark: SparkSession, data_dir: str, as_of=AGE_AS_OF,
                 within_seconds: int = ORDER_LINE_JOIN_SECONDS, dt=None) -> DataFrame:
    """Sale details, optionally of one ``dt`` only (filtered on the orders before the joins)."""
    binlog = read_binlog(spark, data_dir)
    orders_ = C.orders_table(binlog)
    if dt is not None:
        orders_ = orders_.where(F.col("create_date") == F.lit(dt).cast("date"))
    return S.sale_details(orders_, C.lines_table(binlog), C.user_images(binlog), as_of, within_seconds)


def sale_detail_index(spark: SparkSession, data_dir: str, as_of=AGE_AS_OF) -> DataFrame:
    """Order lines joined to orders committed within 300 s, with the buyer's profile as known then."""
    return sale_details(spark, data_dir, as_of).select(*S.SALE_DETAIL_COLUMNS)


SALE_DETAIL_INDEX_SQL = f"""
WITH {IMAGES}, {SALE_DETAILS}
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, sku_name, sku_price, user_gender,
       user_age, user_level, user_known, dt
FROM sd
"""


def top_skus_daily(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The best-selling skus per day by quantity."""
    per_sku = S.sku_sales_daily(sale_details(spark, data_dir))
    order = [F.desc("quantity"), F.desc("revenue"), F.asc("sku_id")]
    return top_per_group(per_sku, ["dt"], order, top).select("dt", "rank", "sku_id", "quantity", "revenue", "lines")


TOP_SKUS_DAILY_SQL = f"""
WITH {IMAGES}, {SALE_DETAILS},
s AS (
  SELECT dt, sku_id, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS quantity,
         CAST(sum(sku_price * coalesce(quantity, 0)) AS DOUBLE) AS revenue, count(*) AS lines
  FROM sd GROUP BY dt, sku_id
)
SELECT dt, rank, sku_id, quantity, revenue, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY quantity DESC, revenue DESC, sku_id) AS rank FROM s
) WHERE rank <= 10
"""


def sales_by_age_gender_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines, value and buyers per day, buyer age band and gender."""
    return S.sales_by_age_gender_daily(sale_details(spark, data_dir))


SALES_BY_AGE_GENDER_DAILY_SQL = f"""
WITH {IMAGES}, {SALE_DETAILS}
SELECT dt, CASE WHEN user_age < 20 THEN 'under_20' WHEN user_age < 30 THEN '20_29' ELSE '30_up' END AS age_band,
       user_gender AS gender, count(*) AS lines, CAST(sum(sku_price) AS DOUBLE) AS value,
       count(DISTINCT user_id) AS buyers
FROM sd GROUP BY 1, 2, 3
"""


def user_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, how many updates there were and which kept fields they changed."""
    return C.user_changes(read_binlog(spark, data_dir))


USER_PROFILE_CHANGES_SQL = f"""
WITH {IMAGES}
SELECT coalesce(a['id'], b['id']) AS id, count(*) AS updates,
       count(*) FILTER (WHERE a['user_level'] IS DISTINCT FROM b['user_level']) AS level_changes,
       count(*) FILTER (WHERE a['gender'] IS DISTINCT FROM b['gender']) AS gender_changes,
       count(*) FILTER (WHERE a['birthday'] IS DISTINCT FROM b['birthday']) AS birthday_changes,
       max(seq) AS last_seq
FROM img WHERE table_name = 'user_info' AND op = 'UPDATE' AND coalesce(a['id'], b['id']) IS NOT NULL GROUP BY 1
"""


def user_demographics(spark: SparkSession, data_dir: str, as_of=AGE_AS_OF) -> DataFrame:
    """Current users by level, gender and age band."""
    return S.user_demographics(user_dimension_load(spark, data_dir), as_of)


USER_DEMOGRAPHICS_SQL = f"""
WITH {IMAGES},
u AS (
  SELECT id, arg_max_null(user_level, (seq, pos)) AS user_level, arg_max_null(gender, (seq, pos)) AS gender,
         arg_max_null(birthday, (seq, pos)) AS birthday
  FROM ui WHERE id IS NOT NULL GROUP BY id
),
a AS (
  SELECT *, CAST(trunc(date_diff('day',
         CASE WHEN regexp_full_match(birthday, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(birthday AS DATE) END,
         DATE '2026-03-15') / 365) AS INTEGER) AS age
  FROM u
)
SELECT user_level, gender,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 20 THEN 'under_20' WHEN age < 30 THEN '20_29' ELSE '30_up' END
         AS age_band,
       count(*) AS users
FROM a GROUP BY 1, 2, 3
"""


def change_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change entries and changed rows per hour, database, table and operation."""
    return Q.change_volume_hourly(read_binlog(spark, data_dir))


CHANGE_VOLUME_HOURLY_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) seq, executed_at, db_name, table_name, op, coalesce(len(rows), 0) AS n FROM binlog)
SELECT make_timestamptz(epoch_us(executed_at) // 3600000000 * 3600000000) AS hour, db_name, table_name, op,
       count(*) AS entries, sum(n) AS changed_rows
FROM e GROUP BY 1, 2, 3, 4
"""


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that contradict the rows stored before them, which shows where the change log lost some."""
    return replica.contradictions(replica.changed_rows(read_binlog(spark, data_dir)))
