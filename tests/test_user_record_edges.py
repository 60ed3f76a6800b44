"""Message checks, flattening and outgoing messages on hand-made records.

Every payload here is made up for the test.
"""

import datetime as dt
import json
import struct

from tidewater.plans import user_records as plan
from tidewater.sources.tables import USER_RECORD_SCHEMA

GOOD = {"accountId": 42, "attributes": {"account_id": 42, "account_status": "active", "billing_plan_id": "7",
                                        "is_safari": "TRUE", "is_windows": False, "last_name": "Zhào", "os": None},
        "billing_plan_category": True, "billing_plan_id": 3, "billing_plan_renewal_type": "monthly",
        "is_mobile": False, "rule_key": "r-1", "user_id": "u42", "variables": {"plugin_variable": "on"},
        "visitor_id": "v-1"}


def _records(spark, payloads, keys=None):
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p if isinstance(p, bytes) else
                                        (p.encode() if isinstance(p, str) else json.dumps(p).encode()))
        key = struct.pack(">q", 42) if keys is None else keys[i]
        rows.append((key, value, "users", 0, i, dt.datetime(2021, 6, 1, 0, 0, i), 0))
    return spark.createDataFrame(rows, USER_RECORD_SCHEMA)


def _variant(**changes):
    doc = json.loads(json.dumps(GOOD))
    for k, v in changes.items():
        if v is ...:
            doc.pop(k)
        else:
            doc[k] = v
    return doc


def test_reject_reasons_in_check_order(spark):
    two_objects = json.dumps(GOOD) + " " + json.dumps(GOOD)
    payloads = [None, b"", '{"accountId": 1', "[1, 2]", _variant(rule_key=...), _variant(rule_key=None),
                _variant(accountId="42"), _variant(accountId=1.5), _variant(billing_plan_id=2 ** 31),
                _variant(billing_plan_id=True), _variant(is_mobile="false"), _variant(attributes=[]),
                _variant(variables={"plugin_variable": 1}), _variant(variables={"x": None}), GOOD,
                _variant(extra_field={"a": 1}), two_objects, json.dumps(GOOD) + "x"]
    got = {r.kafka_offset: r.reason for r in plan.rejected_user_records(_records(spark, payloads)).collect()}
    assert got == {0: "null_value", 1: "null_value", 2: "malformed_json", 3: "malformed_json",
                   4: "missing_field", 5: "missing_field", 6: "wrong_type", 7: "wrong_type", 8: "wrong_type",
                   9: "wrong_type", 10: "wrong_type", 11: "wrong_type", 12: "wrong_type", 13: "wrong_type",
                   16: "malformed_json", 17: "malformed_json"}
    facts = plan.user_facts(_records(spark, payloads)).collect()
    assert sorted(r.kafka_offset for r in facts) == [14, 15]


def test_flattening_keeps_text_and_converts_typed_attributes(spark):
    row = plan.user_facts(_records(spark, [GOOD])).collect()[0]
    assert row.message_key == 42 and row.account_id == 42
    assert row.attributes_account_id == "42"            # a JSON number as its text
    assert row.attributes_billing_plan_id == 7          # text holding an integer
    assert row.attributes_is_safari is True             # text holding true
    assert row.attributes_is_windows is False
    assert row.attributes_os is None                    # JSON null
    assert row.attributes_billing_end_date == ""        # absent key
    assert row.attributes_last_name == "Zhào"
    assert row.variables_plugin_variable == "on"


def test_numbers_keep_the_text_of_the_payload(spark):
    # Invented payload; digits inside strings, also after an escaped quote, are no numbers.
    written = json.dumps(_variant(attributes={"last_name": 'a "1.50", 2', "account_status": "S", "os": "O", "user_id": "U",
                                              "account_id": 12, "billing_end_date": True}))
    written = written.replace('"S"', "1.50").replace('"O"', "-1e3").replace('"U"', " 2.0")
    row = plan.user_facts(_records(spark, [written])).collect()[0]
    assert (row.attributes_account_status, row.attributes_os, row.attributes_user_id) == ("1.50", "-1e3", "2.0")
    assert (row.attributes_last_name, row.attributes_account_id, row.attributes_billing_end_date) == ('a "1.50", 2', "12", "true")


def test_zero_keeps_its_sign(spark):
    # Invented payload with every way to write zero.
    written = json.dumps(_variant(attributes={"last_name": "L", "account_status": "S", "os": "O", "user_id": 0}))
    written = written.replace('"S"', "-0").replace('"O"', "-0.0").replace('"L"', "0E3")
    row = plan.user_facts(_records(spark, [written])).collect()[0]
    assert (row.attributes_account_status, row.attributes_os, row.attributes_last_name, row.attributes_user_id) == ("-0", "-0.0", "0E3", "0")


def test_empty_attributes(spark):
    row = plan.user_facts(_records(spark, [_variant(attributes={}, variables={})])).collect()[0]
    for name in ["account_id", "account_status", "billing_end_date", "last_name", "os", "user_id"]:
        assert getattr(row, f"attributes_{name}") == ""
    assert row.attributes_billing_plan_id is None and row.attributes_is_safari is None
    assert row.variables_plugin_variable == ""
    msg = json.loads(plan.fact_messages(_records(spark, [_variant(attributes={}, variables={})])).collect()[0].fact_value)
    assert msg[1:10] == [""] * 9 and msg[15] == ""


def test_outgoing_message_is_a_typed_array_under_the_input_key(spark):
    key = struct.pack(">q", -5)
    row = plan.fact_messages(_records(spark, [GOOD], keys=[key])).collect()[0]
    assert bytes(row.fact_key) == key
    assert json.loads(row.fact_value) == [42, 42, "active", "", "7", "TRUE", False, "Zhào", None, "",
                                          True, 3, "monthly", False, "r-1", "on", "v-1"]


def test_message_keys(spark):
    keys = [struct.pack(">q", -2), None, b"\x00\x01", struct.pack(">q", 7)]
    rows = {r.kafka_offset: r for r in plan.user_facts(_records(spark, [GOOD] * 4, keys=keys)).collect()}
    assert [rows[i].message_key for i in range(4)] == [-2, None, None, 7]
    mism = {r.kafka_offset for r in plan.key_mismatches(_records(spark, [GOOD] * 4, keys=keys)).collect()}
    assert mism == {0, 1, 2, 3}


def test_resends_keep_the_first_copy(spark):
    recs = _records(spark, [GOOD, GOOD, _variant(visitor_id="v-2"), GOOD])
    assert sorted(r.kafka_offset for r in plan.dedup_user_facts(recs).collect()) == [0, 2]


def test_latest_state_prefers_greatest_offset(spark):
    recs = _records(spark, [GOOD, _variant(rule_key="r-2"), _variant(rule_key="r-3", accountId=43)])
    latest = {r.account_id: r.rule_key for r in plan.fact_users_latest(recs).collect()}
    assert latest == {42: "r-2", 43: "r-3"}


def test_late_messages_use_blocks_across_boundaries(spark):
    rows = []
    times = [0, 10, 5000, 20, 7300, 7301, 30]
    for i, s in enumerate(times):
        rows.append((None, None, "users", 1, i, dt.datetime(2021, 6, 1) + dt.timedelta(seconds=s), 0))
    recs = spark.createDataFrame(rows, USER_RECORD_SCHEMA)
    got = {r.kafka_offset: r.lag_seconds for r in plan.late_user_records(recs, 3600, block=2).collect()}
    assert got == {3: 4980, 6: 7271}


def test_status_changes_stitch_blocks(spark):
    statuses = ["active", "active", "past_due", None, None, "active", "active"]
    docs = [json.loads(json.dumps(GOOD)) for _ in statuses]
    for d, st in zip(docs, statuses):
        d["attributes"]["account_status"] = st
    got = sorted(((r.old_status, r.new_status, r.n_changes)
                  for r in plan.account_status_changes(_records(spark, docs), block=2).collect()), key=repr)
    assert got == sorted([("active", "past_due", 1), ("past_due", None, 1), (None, "active", 1)], key=repr)


def test_payload_must_be_exactly_one_object(spark):
    good = json.dumps(GOOD)
    payloads = [good + "] [" + good, good + ",0] " + good, good + "," + good, " " + good + "\n",
                good[:-1] + ', "rule_key": "r-2"}']
    reasons = {r.kafka_offset: r.reason for r in plan.rejected_user_records(_records(spark, payloads)).collect()}
    assert reasons == {0: "malformed_json", 1: "malformed_json", 2: "malformed_json"}


def test_late_message_splits_a_period(spark):
    # Offsets 0 to 3 were produced at seconds 0, 10, 20 and 5; the last one arrives late.
    plans, seconds = [1, 1, 2, 3], [0, 10, 20, 5]
    rows = _records(spark, [_variant(billing_plan_id=p, visitor_id=f"v-{i}") for i, p in enumerate(plans)]).collect()
    start = dt.datetime(2021, 6, 1)
    rows = [(*r[:5], start + dt.timedelta(seconds=s), r[6]) for r, s in zip(rows, seconds)]
    recs = spark.createDataFrame(rows, USER_RECORD_SCHEMA)
    got = sorted((r.valid_from.second, r.valid_to and r.valid_to.second, r.billing_plan_id)
                 for r in plan.account_periods(plan.first_copy_facts(recs)).collect())
    assert got == [(0, 5, 1), (5, 10, 3), (10, 20, 1), (20, None, 2)]
    changes = {(r.old_plan_id, r.new_plan_id): r.n_changes for r in plan.plan_changes_by_day(recs).collect()}
    assert changes == {(1, 3): 1, (3, 1): 1, (1, 2): 1}


def test_plans_and_windows_count_messages(spark):
    records = _records(spark, [GOOD, GOOD, _variant(accountId=43), _variant(billing_plan_id=4), "no object"])
    records = records.selectExpr("* except (kafka_ts)", "kafka_ts + make_dt_interval(0, 0, 4 * kafka_offset) as kafka_ts")
    day = dt.date(2021, 6, 1)
    assert {tuple(r) for r in plan.plan_mix_by_day(records).collect()} == {(day, "monthly", 3, 3, 2), (day, "monthly", 4, 1, 1)}
    windows = plan.message_counts_by_window(plan.decode(records)).collect()
    assert {(r.window_start.minute, r.window_end.minute, r.n_messages, r.n_accepted) for r in windows} == {
        (0, 10, 3, 3), (10, 20, 2, 1)}
