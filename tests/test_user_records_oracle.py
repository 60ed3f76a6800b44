"""User-record jobs against DuckDB's own JSON checks on the same messages."""

import json
import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import scale_dirs
from tidewater.jobs import user_records as jobs
from tidewater.plans import user_records as plan

CASES = [
    ("user_facts", jobs.USER_FACTS_SQL),
    ("rejected_user_records", jobs.REJECTED_USER_RECORDS_SQL),
    ("fact_messages", jobs.FACT_MESSAGES_SQL),
    ("dedup_user_facts", jobs.DEDUP_USER_FACTS_SQL),
    ("plan_changes_by_day", jobs.PLAN_CHANGES_BY_DAY_SQL),
    ("key_mismatches", jobs.KEY_MISMATCHES_SQL),
    ("plan_mix_by_day", jobs.PLAN_MIX_BY_DAY_SQL),
    ("account_status_changes", jobs.ACCOUNT_STATUS_CHANGES_SQL),
    ("late_user_records", jobs.LATE_USER_RECORDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", scale_dirs("sf0.01", "odd"))
def test_user_record_job_matches_sql(spark, name, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), sql)


@pytest.mark.parametrize("scale", scale_dirs("sf0.01", "odd"))
def test_batch_reports_match_sql(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(data_dir)
    facts = jobs.facts_with_time(spark, data_dir)
    latest = plan.latest_facts(facts)
    assert_same(latest, con, jobs.FACT_USERS_LATEST_SQL)
    assert_same(plan.account_status_counts(latest), con, jobs.ACCOUNT_STATUS_COUNTS_SQL)
    assert_same(plan.account_message_counts(facts), con, jobs.ACCOUNT_MESSAGE_COUNTS_SQL)
    assert_same(plan.reject_counts(jobs.rejects_with_time(spark, data_dir)), con, jobs.REJECT_COUNTS_SQL)
    decoded = plan.decode(jobs._records(spark, data_dir))
    assert_same(plan.message_counts_by_window(decoded), con, jobs.MESSAGE_COUNTS_BY_WINDOW_SQL)


def test_fact_messages_are_17_element_arrays(spark, small_dir):
    facts = {(r.kafka_partition, r.kafka_offset): r for r in jobs.user_facts(spark, small_dir).collect()}
    msgs = jobs.fact_messages(spark, small_dir).collect()
    assert len(msgs) == len(facts)
    for m in msgs:
        arr = json.loads(m.fact_value)
        f = facts[(m.kafka_partition, m.kafka_offset)]
        assert len(arr) == 17
        assert arr[0] == f.account_id
        assert arr[10] == f.billing_plan_category and arr[11] == f.billing_plan_id
        assert arr[16] == f.visitor_id
        assert arr[15] == ("" if f.variables_plugin_variable == "" else f.variables_plugin_variable)


@pytest.mark.parametrize("scale", scale_dirs("sf0.01", "odd"))
def test_status_changes_across_small_blocks(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = plan.account_status_changes(jobs._records(spark, data_dir), block=7)
    assert_same(df, duck(data_dir), jobs.ACCOUNT_STATUS_CHANGES_SQL)
