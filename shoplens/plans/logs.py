"""Reports on the app log itself: routing, decoding, de-duplication and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import posts as P
from shoplens.operators import quality as Q
from shoplens.plans.sql import IMAGES, POSTS
from shoplens.sources.tables import read_app_log, read_binlog


def route_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery stamped with its receipt time and routed to the ``startup`` or ``event`` topic."""
    return P.route_posts(P.decode_posts(read_app_log(spark, data_dir), keep_body=True))


def parse_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup posts as typed records, one per delivery."""
    return P.startup_records(P.decode_posts(read_app_log(spark, data_dir)))


PARSE_STARTUPS_SQL = f"""
WITH {POSTS}
SELECT log_offset, mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM su
"""


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour-event posts as typed records, one per delivery."""
    return P.event_records(P.decode_posts(read_app_log(spark, data_dir)))


PARSE_EVENTS_SQL = f"""
WITH {POSTS}
SELECT log_offset, mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, log_date, log_hour, ts FROM ev
"""


def dedup_app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct post with its first delivery's offset and the number of deliveries."""
    return P.dedup_deliveries(read_app_log(spark, data_dir))


DEDUP_APP_LOG_SQL = """
SELECT min(log_offset) AS log_offset, received_at, logger_host, body, count(*) AS copies
FROM app_log GROUP BY received_at, logger_host, body
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each stage of the active-device job."""
    return Q.stage_counts(P.decode_posts(read_app_log(spark, data_dir)))


STAGE_COUNTS_SQL = f"""
WITH {POSTS}
SELECT 'read' AS stage, count(*) AS rows FROM p
UNION ALL SELECT 'parsed', count(*) FROM p WHERE NOT malformed
UNION ALL SELECT 'startups', count(*) FROM su WHERE mid IS NOT NULL AND mid <> ''
UNION ALL SELECT 'device_days', count(*) FROM dd
"""


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: every rejected app post and order image with its reason."""
    posts = P.decode_posts(read_app_log(spark, data_dir), keep_body=True)
    return Q.rejected_posts(posts).unionByName(Q.rejected_orders(read_binlog(spark, data_dir)))


def bad_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected input records counted by source and reason."""
    return Q.bad_record_report(rejected_records(spark, data_dir))


BAD_RECORD_REPORT_SQL = f"""
WITH {POSTS}, {IMAGES},
r AS (
  SELECT 'app_log' AS source, 'malformed_body' AS reason, count(*) AS records FROM p WHERE malformed
  UNION ALL SELECT 'app_log', 'missing_mid', count(*) FROM su WHERE mid IS NULL OR mid = ''
  UNION ALL SELECT 'binlog', 'bad_create_time', count(*) FROM oi WHERE create_local IS NULL
  UNION ALL SELECT 'binlog', 'bad_amount', count(*) FROM oi WHERE TRY_CAST(total_amount AS DECIMAL(18,2)) IS NULL
)
SELECT * FROM r WHERE records > 0
"""


def malformed_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-log rows whose body is not a JSON object."""
    posts = P.decode_posts(read_app_log(spark, data_dir), keep_body=True)
    return posts.where(F.col("malformed")).select("log_offset", "received_at", "logger_host", "body")
