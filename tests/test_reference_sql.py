"""Each report with a reference SQL statement must return the same rows as DuckDB does."""

import pytest

from shoplens.plans import activity, alerts, customers, dashboard, logs, marketing, orders, search, staff
from tests.compare import assert_same, duck

CASES = {
    "parse_startups": (logs.parse_startups, logs.PARSE_STARTUPS_SQL),
    "parse_events": (logs.parse_events, logs.PARSE_EVENTS_SQL),
    "dedup_app_log": (logs.dedup_app_log, logs.DEDUP_APP_LOG_SQL),
    "stage_counts": (logs.stage_counts, logs.STAGE_COUNTS_SQL),
    "dau_table_load": (activity.dau_table_load, activity.DAU_TABLE_LOAD_SQL),
    "dau_daily": (activity.dau_daily, activity.DAU_DAILY_SQL),
    "dau_hourly": (activity.dau_hourly, activity.DAU_HOURLY_SQL),
    "new_devices_daily": (activity.new_devices_daily, activity.NEW_DEVICES_DAILY_SQL),
    "device_first_seen": (activity.device_first_seen, activity.DEVICE_FIRST_SEEN_SQL),
    "dau_by_segment": (activity.dau_by_segment, activity.DAU_BY_SEGMENT_SQL),
    "next_day_retention": (activity.next_day_retention, activity.NEXT_DAY_RETENTION_SQL),
    "active_accounts_daily": (activity.active_accounts_daily, activity.ACTIVE_ACCOUNTS_DAILY_SQL),
    "event_counts_hourly": (activity.event_counts_hourly, activity.EVENT_COUNTS_HOURLY_SQL),
    "page_transitions": (activity.page_transitions, activity.PAGE_TRANSITIONS_SQL),
    "item_engagement_daily": (activity.item_engagement_daily, activity.ITEM_ENGAGEMENT_DAILY_SQL),
    "device_account_fanout": (activity.device_account_fanout, activity.DEVICE_ACCOUNT_FANOUT_SQL),
    "parse_order_details": (orders.parse_order_details, orders.PARSE_ORDER_DETAILS_SQL),
    "parse_users": (orders.parse_users, orders.PARSE_USERS_SQL),
    "user_dimension_load": (orders.user_dimension_load, orders.USER_DIMENSION_LOAD_SQL),
    "gmv_daily": (orders.gmv_daily, orders.GMV_DAILY_SQL),
    "gmv_hourly": (orders.gmv_hourly, orders.GMV_HOURLY_SQL),
    "gmv_by_province_daily": (orders.gmv_by_province_daily, orders.GMV_BY_PROVINCE_DAILY_SQL),
    "pair_orders": (orders.pair_orders, orders.PAIR_ORDERS_SQL),
    "sale_detail_index": (orders.sale_detail_index, orders.SALE_DETAIL_INDEX_SQL),
    "user_profile_changes": (orders.user_profile_changes, orders.USER_PROFILE_CHANGES_SQL),
    "change_volume_hourly": (orders.change_volume_hourly, orders.CHANGE_VOLUME_HOURLY_SQL),
    "daily_totals": (dashboard.daily_totals, dashboard.DAILY_TOTALS_SQL),
    "hourly_comparison": (dashboard.hourly_comparison, dashboard.HOURLY_COMPARISON_SQL),
    "active_buyers_daily": (dashboard.active_buyers_daily, dashboard.ACTIVE_BUYERS_DAILY_SQL),
    "apply_index_mutations": (staff.apply_index_mutations, staff.APPLY_INDEX_MUTATIONS_SQL),
    "orders_table_load": (orders.orders_table_load, orders.ORDERS_TABLE_LOAD_SQL),
    "parse_orders": (orders.parse_orders, orders.PARSE_ORDERS_SQL),
    "late_order_report": (orders.late_order_report, orders.LATE_ORDER_REPORT_SQL),
    "top_skus_daily": (orders.top_skus_daily, orders.TOP_SKUS_DAILY_SQL),
    "sales_by_age_gender_daily": (orders.sales_by_age_gender_daily, orders.SALES_BY_AGE_GENDER_DAILY_SQL),
    "user_demographics": (orders.user_demographics, orders.USER_DEMOGRAPHICS_SQL),
    "bad_record_report": (logs.bad_record_report, logs.BAD_RECORD_REPORT_SQL),
    "dau_first_batch_wins": (activity.dau_first_batch_wins, activity.DAU_FIRST_BATCH_WINS_SQL),
    "union_indexes": (staff.union_indexes, staff.UNION_INDEXES_SQL),
    "coupon_claimants": (alerts.coupon_claimants, alerts.COUPON_CLAIMANTS_SQL),
    "match_text": (search.match_text, search.MATCH_TEXT_SQL),
    "user_profile_history": (customers.user_profile_history, customers.USER_PROFILE_HISTORY_SQL),
    "app_sessions": (customers.app_sessions, customers.APP_SESSIONS_SQL),
    "purchase_funnel": (customers.purchase_funnel, customers.PURCHASE_FUNNEL_SQL),
    "items_bought_together": (customers.items_bought_together, customers.ITEMS_BOUGHT_TOGETHER_SQL),
    "order_attribution": (marketing.order_attribution, marketing.ORDER_ATTRIBUTION_SQL),
    "customer_segments": (marketing.customer_segments, marketing.CUSTOMER_SEGMENTS_SQL),
    "identify_visitors": (marketing.identify_visitors, marketing.IDENTIFY_VISITORS_SQL),
    "payment_reconciliation": (customers.payment_reconciliation, customers.PAYMENT_RECONCILIATION_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    from tests.conftest import data_dir

    df = query(spark, data_dir(folder))
    got = df.collect()
    rel = duck(folder).sql(sql)
    expected = rel.fetchall()
    assert expected, f"{name}: reference result is empty"
    assert [c for c in rel.columns] == df.columns, f"{name}: columns {df.columns} vs {rel.columns}"
    assert_same(got, expected, df.columns)
