"""Business defaults shared by the jobs.

Every job takes these as keyword parameters; the values below are the
ones the shop runs with.
"""

import datetime as _dt

# Business dates and hours are local time, UTC+8 (China Standard Time has
# had no daylight saving since 1991, so a fixed offset is exact).
LOCAL_UTC_OFFSET_HOURS = 8

# Dashboard date used when a report is asked for without one.
REPORT_DATE = _dt.date(2026, 3, 5)

# Date at which buyer ages are measured.
AGE_AS_OF = _dt.date(2026, 3, 15)

# Coupon-abuse rule: sliding windows of 5 minutes that start every 10 s,
# alerting at 3 or more claimants.
ALERT_WINDOW_SECONDS = 300
ALERT_SLIDE_SECONDS = 10
ALERT_MIN_CLAIMANTS = 3

# An order line joins its order when their commits are at most this far apart.
ORDER_LINE_JOIN_SECONDS = 300

# Keyword searches run with these when no keyword is given.
SALES_KEYWORD = "蓝色 手机"
STAFF_KEYWORD = "篮球"

# Delay after which an order counts as late in the late-order report.
LATE_ORDER_DELAY_SECONDS = 300
