"""Shared SQL fragments for the independent DuckDB statements that check the reports.

``POSTS`` decodes ``app_log`` the way the Spark jobs do: epoch
milliseconds truncated from microseconds, local date and two-digit hour at
UTC+8, and every field read as text.
"""

LOCAL_OFFSET_US = 8 * 3600 * 1_000_000

POSTS = f"""
posts AS (
  SELECT log_offset, received_at, logger_host, body,
         epoch_us(received_at) // 1000 AS ts,
         CAST(DATE '1970-01-01' + CAST((epoch_us(received_at) + {LOCAL_OFFSET_US}) // 86400000000 AS INTEGER) AS DATE) AS log_date,
         lpad(CAST(((epoch_us(received_at) + {LOCAL_OFFSET_US}) // 3600000000) % 24 AS VARCHAR), 2, '0') AS log_hour,
         NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS malformed
  FROM app_log
),
p AS (
  SELECT *,
    CASE WHEN NOT malformed THEN json_extract_string(body, '$.type') END AS type,
    CASE WHEN NOT malformed THEN json_extract_string(body, '$.mid') END AS mid,
    CASE WHEN NOT malformed THEN json_extract_string(body, '$.uid') END AS uid,
    CASE WHEN NOT malformed THEN json_extract_string(body, '$.appid') END AS appid,
    CASE WHEN NOT malformed THEN json_extract_string(body, '$.area') END AS area,
    CASE WHEN NOT malformed THEN json_extract_string(body, '$.os') END AS os,
    CASE WHEN NOT malformed THEN json_extract_string(body, '$.ch') END AS ch,
    CASE WHEN NOT malformed THEN json_extract_string(body, '$.vs') END AS vs,
    CASE WHEN NOT malformed THEN json_extract_string(body, '$.evid') END AS evid,
    CASE WHEN NOT malformed THEN json_extract_string(body, '$.pgid') END AS pgid,
    CASE WHEN NOT malformed THEN json_extract_string(body, '$.npgid') END AS npgid,
    CASE WHEN NOT malformed THEN json_extract_string(body, '$.itemid') END AS itemid
  FROM posts
),
su AS (SELECT * FROM p WHERE NOT malformed AND type IS NOT DISTINCT FROM 'startup'),
ev AS (SELECT * FROM p WHERE NOT malformed AND type IS DISTINCT FROM 'startup'),
dd AS (
  SELECT log_date, mid,
         arg_min_null(log_hour, (ts, log_offset)) AS log_hour, arg_min_null(uid, (ts, log_offset)) AS uid,
         arg_min_null(appid, (ts, log_offset)) AS appid, arg_min_null(area, (ts, log_offset)) AS area,
         arg_min_null(os, (ts, log_offset)) AS os, arg_min_null(ch, (ts, log_offset)) AS ch,
         arg_min_null(vs, (ts, log_offset)) AS vs, min(ts) AS ts
  FROM su WHERE mid IS NOT NULL AND mid <> ''
  GROUP BY log_date, mid
)"""

IMAGES = """
img AS (
  SELECT DISTINCT seq, executed_at, table_name, op, pos - 1 AS pos,
         map_from_entries(list_transform(r.after, lambda x: (x.name, x.value))) AS a,
         map_from_entries(list_transform(r.before, lambda x: (x.name, x.value))) AS b
  FROM (SELECT seq, executed_at, table_name, op, unnest(rows) AS r, generate_subscripts(rows, 1) AS pos
        FROM binlog WHERE entry_type = 'ROWDATA' AND db_name = 'shop')
),
oi AS (
  SELECT seq, pos, executed_at, a['id'] AS id, a['consignee'] AS consignee, a['consignee_tel'] AS consignee_tel,
         a['total_amount'] AS total_amount, a['order_status'] AS order_status, a['user_id'] AS user_id,
         a['payment_way'] AS payment_way, a['delivery_address'] AS delivery_address,
         a['order_comment'] AS order_comment, a['out_trade_no'] AS out_trade_no, a['trade_body'] AS trade_body,
         a['create_time'] AS create_time, a['operate_time'] AS operate_time, a['expire_time'] AS expire_time,
         a['tracking_no'] AS tracking_no, a['parent_order_id'] AS parent_order_id, a['img_url'] AS img_url,
         a['province_id'] AS province_id,
         CASE WHEN regexp_full_match(a['create_time'], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_strptime(a['create_time'], '%Y-%m-%d %H:%M:%S') END AS create_local
  FROM img WHERE table_name = 'order_info' AND op = 'INSERT'
),
orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn FROM oi WHERE id IS NOT NULL
  ) WHERE rn = 1 AND create_local IS NOT NULL
),
od AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT seq, pos, executed_at, a['id'] AS id, a['order_id'] AS order_id, a['sku_id'] AS sku_id,
           a['sku_name'] AS sku_name, a['order_price'] AS order_price, a['sku_num'] AS sku_num,
           row_number() OVER (PARTITION BY a['id'] ORDER BY seq DESC, pos DESC) AS rn
    FROM img WHERE table_name = 'order_detail' AND op = 'INSERT' AND a['id'] IS NOT NULL
  ) WHERE rn = 1
),
ui AS (
  SELECT seq, pos, executed_at, op, a['id'] AS id, a['login_name'] AS login_name, a['user_level'] AS user_level,
         a['birthday'] AS birthday, a['gender'] AS gender
  FROM img WHERE table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')
)"""

# Search tokens in RE2: a Han character, or a run of letters and digits that are not Han.
TOKEN_RE2 = r"\p{Han}|(?:[^\p{Han}\P{L}]|[^\p{Han}\P{N}])+"

# Masks the middle of each run of 7+ ASCII word characters.
MASK_PHONE = "regexp_replace({col}, '([A-Za-z0-9_]{{3}})[A-Za-z0-9_]*([A-Za-z0-9_]{{4}})', '\\1****\\2', 'g')"

SALE_DETAILS = r"""
j AS (
  SELECT od.id AS order_detail_id, od.order_id, o.order_status, o.create_time, o.user_id, od.sku_id, od.sku_name,
         TRY_CAST(od.order_price AS DOUBLE) AS sku_price, TRY_CAST(od.sku_num AS INTEGER) AS quantity,
         CAST(o.create_local AS DATE) AS dt, greatest(od.executed_at, o.executed_at) AS at
  FROM od JOIN orders o ON od.order_id = o.id
  WHERE abs(epoch_us(od.executed_at) - epoch_us(o.executed_at)) <= 300000000
),
prof AS (
  SELECT j.order_detail_id, arg_max_null(ui.gender, (ui.seq, ui.pos)) AS g,
         arg_max_null(ui.user_level, (ui.seq, ui.pos)) AS l, arg_max_null(ui.birthday, (ui.seq, ui.pos)) AS b
  FROM j JOIN ui ON ui.id = j.user_id AND ui.executed_at <= j.at GROUP BY j.order_detail_id
),
sd AS (
  SELECT j.order_detail_id, order_id, order_status, create_time, user_id, sku_id, sku_name, sku_price,
         prof.g AS user_gender,
         CASE WHEN prof.order_detail_id IS NULL THEN 0
              ELSE coalesce(CAST(trunc(date_diff('day',
                   CASE WHEN regexp_full_match(prof.b, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(prof.b AS DATE) END,
                   DATE '2026-03-15') / 365) AS INTEGER), 0) END AS user_age,
         prof.l AS user_level, prof.order_detail_id IS NOT NULL AS user_known, dt, quantity
  FROM j LEFT JOIN prof USING (order_detail_id)
)"""
