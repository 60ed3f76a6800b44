"""Every attribution job equals its DuckDB statement on the same tables."""

import pytest

from tests.compare import assert_same, duck
from tests.conftest import scale_dirs
from tidewater.jobs import attribution as jobs

CASES = [
    ("touches_with_date", jobs.TOUCHES_WITH_DATE_SQL),
    ("purchases_clean", jobs.PURCHASES_CLEAN_SQL),
    ("closing_credits", jobs.CLOSING_CREDITS_SQL),
    ("assist_credits", jobs.ASSIST_CREDITS_SQL),
    ("attribution_credits", jobs.ATTRIBUTION_CREDITS_SQL),
    ("earlier_touch_lists", jobs.EARLIER_TOUCH_LISTS_SQL),
    ("earlier_touch_counts", jobs.EARLIER_TOUCH_COUNTS_SQL),
    ("billing_by_source_day", jobs.BILLING_BY_SOURCE_DAY_SQL),
    ("first_credited_day", jobs.FIRST_CREDITED_DAY_SQL),
    ("registrations_by_source_day", jobs.REGISTRATIONS_BY_SOURCE_DAY_SQL),
    ("attribution_report", jobs.ATTRIBUTION_REPORT_SQL),
    ("unassigned_billing", jobs.UNASSIGNED_BILLING_SQL),
    ("credited_revenue_by_source", jobs.CREDITED_REVENUE_BY_SOURCE_SQL),
    ("touches_by_source_day", jobs.TOUCHES_BY_SOURCE_DAY_SQL),
    ("first_touch_attribution", jobs.FIRST_TOUCH_ATTRIBUTION_SQL),
    ("last_touch_attribution", jobs.LAST_TOUCH_ATTRIBUTION_SQL),
    ("conversion_by_source", jobs.CONVERSION_BY_SOURCE_SQL),
    ("days_to_first_purchase", jobs.DAYS_TO_FIRST_PURCHASE_SQL),
    ("registrations_by_first_source", jobs.REGISTRATIONS_BY_FIRST_SOURCE_SQL),
    ("time_decay_attribution", jobs.TIME_DECAY_ATTRIBUTION_SQL),
    ("sessions_by_source_day", jobs.SESSIONS_BY_SOURCE_DAY_SQL),
    ("campaign_credits", jobs.CAMPAIGN_CREDITS_SQL),
    ("repeat_buyers_by_first_source", jobs.REPEAT_BUYERS_BY_FIRST_SOURCE_SQL),
    ("cohort_lifetime_value", jobs.COHORT_LIFETIME_VALUE_SQL),
    ("purchase_paths", jobs.PURCHASE_PATHS_SQL),
    ("first_purchase_curve", jobs.FIRST_PURCHASE_CURVE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", scale_dirs("sf0.01", "odd"))
def test_attribution_job_matches_sql(spark, name, sql, scale):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)
