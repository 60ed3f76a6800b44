"""Message checks and flattening against a plain-Python statement of the rules, on generated
payloads. Every payload is made up for the test."""

import datetime as dt
import json
import random
import re
import struct

from tidewater.functions.records import ATTRIBUTE_KEYS, REASONS, REQUIRED_FIELDS
from tidewater.plans import user_records as plan
from tidewater.sources.tables import USER_RECORD_SCHEMA

BASE = {"accountId": 7, "attributes": {"account_id": 7, "account_status": "active", "billing_end_date": "2021-02-28",
                                       "billing_plan_id": 3, "is_safari": False, "is_windows": True,
                                       "last_name": "Ng", "os": "ios", "user_id": "u7"},
        "billing_plan_category": True, "billing_plan_id": 3, "billing_plan_renewal_type": "annual",
        "is_mobile": False, "rule_key": "r", "user_id": "t7", "variables": {"plugin_variable": "on"},
        "visitor_id": "v7"}
ODD_VALUES = [None, "", "7", " 12 ", "true", "FALSE", "x", 0, -3, 2 ** 31, 2 ** 63, -(2 ** 63), 2.5, True, False,
              {"a": 1}, [1, 2], "Zhào", "  spaced  "]


def _mutate(rng):
    doc = json.loads(json.dumps(BASE))
    for _ in range(rng.randint(0, 3)):
        where = rng.choice(["top", "attr", "vars"])
        if where == "top":
            key = rng.choice(REQUIRED_FIELDS)
            if rng.random() < 0.3:
                doc.pop(key, None)
            else:
                doc[key] = rng.choice(ODD_VALUES)
        elif where == "attr" and isinstance(doc.get("attributes"), dict):
            key = rng.choice(ATTRIBUTE_KEYS)
            if rng.random() < 0.3:
                doc["attributes"].pop(key, None)
            else:
                doc["attributes"][key] = rng.choice(ODD_VALUES)
        elif where == "vars" and isinstance(doc.get("variables"), dict):
            doc["variables"] = rng.choice([{}, {"plugin_variable": rng.choice(ODD_VALUES)}, {"other": "x"}])
    text = json.dumps(doc, ensure_ascii=rng.random() < 0.5)
    roll = rng.random()
    if roll < 0.05:
        text = text[: rng.randint(1, len(text) - 1)]
    elif roll < 0.08:
        text = text + " " + text
    return text.encode()


def _is_int(v, bits):
    return type(v) is int and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)


def expected_reason(raw):
    if raw is None or len(raw) == 0:
        return "null_value"
    try:
        doc = json.loads(raw.decode())
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "malformed_json"
    if any(doc.get(f) is None for f in REQUIRED_FIELDS):
        return "missing_field"
    ok = (_is_int(doc["accountId"], 64) and _is_int(doc["billing_plan_id"], 32)
          and all(type(doc[f]) is bool for f in ["billing_plan_category", "is_mobile"])
          and all(isinstance(doc[f], str) for f in ["billing_plan_renewal_type", "rule_key", "user_id", "visitor_id"])
          and isinstance(doc["attributes"], dict) and isinstance(doc["variables"], dict)
          and all(isinstance(v, str) for v in doc["variables"].values()))
    return None if ok else "wrong_type"


def _text(m, key):
    if key not in m:
        return ""
    v = m[key]
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _int(m, key):
    v = m.get(key)
    if _is_int(v, 32):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v) and _is_int(int(v), 32):
        return int(v)
    return None


def _bool(m, key):
    v = m.get(key)
    if type(v) is bool:
        return v
    if isinstance(v, str) and v.strip().lower() in ("true", "false"):
        return v.strip().lower() == "true"
    return None


def expected_fact(raw):
    doc = json.loads(raw.decode())
    a = doc["attributes"]
    row = [doc["accountId"]]
    for key in ATTRIBUTE_KEYS:
        row.append(_int(a, key) if key == "billing_plan_id" else _bool(a, key) if key in ("is_safari", "is_windows")
                   else _text(a, key))
    row += [doc["billing_plan_category"], doc["billing_plan_id"], doc["billing_plan_renewal_type"], doc["is_mobile"],
            doc["rule_key"], _text(doc["variables"], "plugin_variable"), doc["visitor_id"]]
    return row


def test_generated_messages(spark):
    rng = random.Random(21)
    payloads = [_mutate(rng) for _ in range(700)] + [None, b""]
    rows = [(struct.pack(">q", 7), p, "users", 0, i, dt.datetime(2021, 6, 1), 0) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, USER_RECORD_SCHEMA)
    reasons = {r.kafka_offset: r.reason for r in plan.rejected_user_records(records).collect()}
    facts = {r.kafka_offset: r for r in plan.user_facts(records).collect()}
    assert len(reasons) + len(facts) == len(payloads)
    assert set(reasons.values()) == set(REASONS)
    for i, raw in enumerate(payloads):
        want = expected_reason(raw)
        assert reasons.get(i) == want, (raw, reasons.get(i), want)
        if want is None:
            got = facts[i]
            assert [got[c] for c in plan.FACT_COLUMNS[3:]] == expected_fact(raw), raw
    assert 50 < len(facts) < len(payloads) - 50
