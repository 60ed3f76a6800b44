"""Batch jobs over the ``user_records`` dump of the keyed user topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import user_records as plan
from tidewater.session import table_path
from tidewater.sources.tables import read_user_records


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_user_records(spark, table_path(data_dir, "user_records"))


# Messages checked with DuckDB's own JSON functions, in the order of the checks.
_CHECKED_CTE = r"""
WITH r AS (SELECT kafka_partition, kafka_offset, record_key, record_value, kafka_ts,
                  CASE WHEN record_value IS NOT NULL THEN decode(record_value) END AS payload
           FROM user_records),
     rj AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM r),
     c AS (SELECT *,
             CASE
               WHEN record_value IS NULL OR octet_length(record_value) = 0 THEN 'null_value'
               WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed_json'
               WHEN coalesce(json_type(j, '$.accountId'), 'NULL') = 'NULL'
                 OR coalesce(json_type(j, '$.attributes'), 'NULL') = 'NULL'
                 OR coalesce(json_type(j, '$.billing_plan_category'), 'NULL') = 'NULL'
                 OR coalesce(json_type(j, '$.billing_plan_id'), 'NULL') = 'NULL'
                 OR coalesce(json_type(j, '$.billing_plan_renewal_type'), 'NULL') = 'NULL'
                 OR coalesce(json_type(j, '$.is_mobile'), 'NULL') = 'NULL'
                 OR coalesce(json_type(j, '$.rule_key'), 'NULL') = 'NULL'
                 OR coalesce(json_type(j, '$.user_id'), 'NULL') = 'NULL'
                 OR coalesce(json_type(j, '$.variables'), 'NULL') = 'NULL'
                 OR coalesce(json_type(j, '$.visitor_id'), 'NULL') = 'NULL' THEN 'missing_field'
               WHEN json_type(j, '$.accountId') NOT IN ('BIGINT', 'UBIGINT')
                 OR TRY_CAST(json_extract_string(j, '$.accountId') AS BIGINT) IS NULL
                 OR json_type(j, '$.billing_plan_id') NOT IN ('BIGINT', 'UBIGINT')
                 OR TRY_CAST(json_extract_string(j, '$.billing_plan_id') AS INTEGER) IS NULL
                 OR json_type(j, '$.billing_plan_category') <> 'BOOLEAN'
                 OR json_type(j, '$.is_mobile') <> 'BOOLEAN'
                 OR json_type(j, '$.billing_plan_renewal_type') <> 'VARCHAR'
                 OR json_type(j, '$.rule_key') <> 'VARCHAR'
                 OR json_type(j, '$.user_id') <> 'VARCHAR'
                 OR json_type(j, '$.visitor_id') <> 'VARCHAR'
                 OR json_type(j, '$.attributes') <> 'OBJECT'
                 OR json_type(j, '$.variables') <> 'OBJECT'
                 OR EXISTS (SELECT 1 FROM json_each(json_extract(j, '$.variables')) e
                            WHERE e.type <> 'VARCHAR') THEN 'wrong_type'
             END AS reason
           FROM rj)
"""


def _text(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IS NULL THEN '' "
            f"WHEN json_type(j, '{path}') = 'NULL' THEN NULL "
            f"WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') "
            f"ELSE CAST(json_extract(j, '{path}') AS VARCHAR) END")


def _int(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '{path}') AS INTEGER) "
            f"WHEN json_type(j, '{path}') = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string(j, '{path}'), '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim(json_extract_string(j, '{path}')) AS INTEGER) END")


def _bool(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') = 'BOOLEAN' THEN CAST(json_extract(j, '{path}') AS BOOLEAN) "
            f"WHEN json_type(j, '{path}') = 'VARCHAR' "
            f"AND lower(trim(json_extract_string(j, '{path}'))) IN ('true', 'false') "
            f"THEN lower(trim(json_extract_string(j, '{path}'))) = 'true' END")


_FACTS_SELECT = f"""
SELECT kafka_partition, kafka_offset,
       CASE WHEN octet_length(record_key) = 8 THEN
            CAST(('0x' || hex(record_key))::UBIGINT::BIGINT AS BIGINT) END AS message_key,
       CAST(json_extract(j, '$.accountId') AS BIGINT) AS account_id,
       {_text('$.attributes.account_id')} AS attributes_account_id,
       {_text('$.attributes.account_status')} AS attributes_account_status,
       {_text('$.attributes.billing_end_date')} AS attributes_billing_end_date,
       {_int('$.attributes.billing_plan_id')} AS attributes_billing_plan_id,
       {_bool('$.attributes.is_safari')} AS attributes_is_safari,
       {_bool('$.attributes.is_windows')} AS attributes_is_windows,
       {_text('$.attributes.last_name')} AS attributes_last_name,
       {_text('$.attributes.os')} AS attributes_os,
       {_text('$.attributes.user_id')} AS attributes_user_id,
       CAST(json_extract(j, '$.billing_plan_category') AS BOOLEAN) AS billing_plan_category,
       CAST(json_extract(j, '$.billing_plan_id') AS INTEGER) AS billing_plan_id,
       json_extract_string(j, '$.billing_plan_renewal_type') AS billing_plan_renewal_type,
       CAST(json_extract(j, '$.is_mobile') AS BOOLEAN) AS is_mobile,
       json_extract_string(j, '$.rule_key') AS rule_key,
       {_text('$.variables.plugin_variable')} AS variables_plugin_variable,
       json_extract_string(j, '$.visitor_id') AS visitor_id,
       kafka_ts
FROM c WHERE reason IS NULL
"""

_FACTS_CTE = _CHECKED_CTE + f", facts AS ({_FACTS_SELECT})"

_FACT_COLS = ", ".join(plan.FACT_COLUMNS)

USER_FACTS_SQL = _FACTS_CTE + f"SELECT {_FACT_COLS} FROM facts"


def user_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted user message flattened to its 17-field fact."""
    return plan.user_facts(_records(spark, data_dir))


REJECTED_USER_RECORDS_SQL = _CHECKED_CTE + """
SELECT kafka_partition, kafka_offset, record_key, payload, reason FROM c WHERE reason IS NOT NULL
"""


def rejected_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that cannot become a fact, with its payload and the first failed check."""
    return plan.rejected_user_records(_records(spark, data_dir))


def _raw(path: str) -> str:
    """A map value's JSON as found, or the string "" when the key is absent."""
    return f"coalesce(json_extract(j, '{path}'), '\"\"'::JSON)"


FACT_MESSAGES_SQL = _CHECKED_CTE + f"""
SELECT kafka_partition, kafka_offset, record_key AS fact_key,
       CAST(json_array(json_extract(j, '$.accountId'),
                       {_raw('$.attributes.account_id')}, {_raw('$.attributes.account_status')},
                       {_raw('$.attributes.billing_end_date')}, {_raw('$.attributes.billing_plan_id')},
                       {_raw('$.attributes.is_safari')}, {_raw('$.attributes.is_windows')},
                       {_raw('$.attributes.last_name')}, {_raw('$.attributes.os')}, {_raw('$.attributes.user_id')},
                       json_extract(j, '$.billing_plan_category'), json_extract(j, '$.billing_plan_id'),
                       json_extract(j, '$.billing_plan_renewal_type'), json_extract(j, '$.is_mobile'),
                       json_extract(j, '$.rule_key'), {_raw('$.variables.plugin_variable')},
                       json_extract(j, '$.visitor_id')) AS VARCHAR) AS fact_value
FROM c WHERE reason IS NULL
"""


def fact_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outgoing message of each accepted record: its key and a 17-element JSON array."""
    return plan.fact_messages(_records(spark, data_dir))


# Messages that are no resend of an earlier one.
_FIRSTS_CTE = _FACTS_CTE + """
, firsts AS (SELECT kafka_partition, kafka_offset FROM user_records
             QUALIFY row_number() OVER (PARTITION BY kafka_partition, record_key, record_value
                                        ORDER BY kafka_offset) = 1)
"""

DEDUP_USER_FACTS_SQL = _FIRSTS_CTE + f"""
SELECT {_FACT_COLS} FROM facts JOIN firsts USING (kafka_partition, kafka_offset)
"""


def dedup_user_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """User facts with producer resends removed, keeping each message's first copy."""
    return plan.dedup_user_facts(_records(spark, data_dir))


KEY_MISMATCHES_SQL = _FACTS_CTE + """
SELECT kafka_partition, kafka_offset, message_key, account_id FROM facts
WHERE message_key IS NULL OR message_key <> account_id
"""


def key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages whose key is missing or names another account than the payload."""
    return plan.key_mismatches(_records(spark, data_dir))


PLAN_MIX_BY_DAY_SQL = _FACTS_CTE + """
SELECT CAST(kafka_ts AS DATE) AS day, billing_plan_renewal_type, billing_plan_id,
       count(*) AS n_messages, count(DISTINCT account_id) AS n_accounts
FROM facts GROUP BY ALL
"""


def plan_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct accounts per producer day, renewal type and billing plan."""
    return plan.plan_mix_by_day(_records(spark, data_dir))


LATE_USER_RECORDS_SQL = """
WITH m AS (SELECT kafka_partition, kafka_offset, kafka_ts,
                  max(kafka_ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_ts
           FROM user_records)
SELECT kafka_partition, kafka_offset, kafka_ts, max_earlier_ts,
       CAST((epoch_us(max_earlier_ts) - epoch_us(kafka_ts)) // 1000000 AS BIGINT) AS lag_seconds
FROM m WHERE kafka_ts < max_earlier_ts - INTERVAL 1 HOUR
"""


def late_user_records(spark: SparkSession, data_dir: str, lag_seconds: int = 3600) -> DataFrame:
    """Messages whose producer time lags more than an hour behind earlier ones of their partition."""
    return plan.late_user_records(_records(spark, data_dir), lag_seconds)


FACT_USERS_LATEST_SQL = _FACTS_CTE + """
SELECT account_id, kafka_partition, kafka_offset, attributes_account_id, attributes_account_status,
       attributes_billing_end_date, attributes_billing_plan_id, attributes_is_safari, attributes_is_windows,
       attributes_last_name, attributes_os, attributes_user_id, billing_plan_category, billing_plan_id,
       billing_plan_renewal_type, is_mobile, rule_key, variables_plugin_variable, visitor_id
FROM facts
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY kafka_offset DESC, kafka_partition DESC) = 1
"""

ACCOUNT_STATUS_COUNTS_SQL = _FACTS_CTE + """
, latest AS (SELECT * FROM facts
             QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY kafka_offset DESC, kafka_partition DESC) = 1)
SELECT attributes_account_status, count(*) AS n_accounts FROM latest GROUP BY 1
"""

ACCOUNT_MESSAGE_COUNTS_SQL = _FACTS_CTE + """
SELECT account_id, count(*) AS n_messages, count(DISTINCT visitor_id) AS n_visitors,
       min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
FROM facts GROUP BY 1
"""

REJECT_COUNTS_SQL = _CHECKED_CTE + """
SELECT reason, count(*) AS n_messages, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
FROM c WHERE reason IS NOT NULL GROUP BY 1
"""

MESSAGE_COUNTS_BY_WINDOW_SQL = _CHECKED_CTE + """
SELECT time_bucket(INTERVAL 10 MINUTE, kafka_ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, kafka_ts) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS n_messages, count(*) FILTER (WHERE reason IS NULL) AS n_accepted
FROM c GROUP BY 1, 2
"""


def facts_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted facts with their producer time, for the per-account and per-day counts."""
    return plan.accepted(plan.decode(_records(spark, data_dir))).select(*plan.FACT_COLUMNS, "kafka_ts")


def rejects_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.decode(_records(spark, data_dir)).where(F.col("reason").isNotNull()).select(
        *plan.MESSAGE_ID, "reason", "kafka_ts")


ACCOUNT_STATUS_CHANGES_SQL = _FACTS_CTE + """
, seq AS (SELECT account_id, kafka_ts, attributes_account_status AS status,
                 lag(attributes_account_status) OVER w AS old_status,
                 row_number() OVER w AS n
          FROM facts WINDOW w AS (PARTITION BY account_id ORDER BY kafka_offset, kafka_partition))
SELECT CAST(kafka_ts AS DATE) AS day, old_status, status AS new_status,
       count(*) AS n_changes, count(DISTINCT account_id) AS n_accounts
FROM seq WHERE n > 1 AND old_status IS DISTINCT FROM status
GROUP BY 1, 2, 3
"""


def account_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and (old, new) status: messages that changed an account's status, and accounts."""
    return plan.account_status_changes(_records(spark, data_dir))


PLAN_CHANGES_BY_DAY_SQL = _FIRSTS_CTE + """
, seq AS (SELECT account_id, facts.kafka_ts, billing_plan_id AS plan_id, lag(billing_plan_id) OVER w AS old_plan_id,
                 row_number() OVER w AS n
          FROM facts JOIN firsts USING (kafka_partition, kafka_offset)
          WINDOW w AS (PARTITION BY account_id ORDER BY facts.kafka_ts, kafka_offset, kafka_partition))
SELECT CAST(kafka_ts AS DATE) AS day, old_plan_id, plan_id AS new_plan_id,
       count(*) AS n_changes, count(DISTINCT account_id) AS n_accounts
FROM seq WHERE n > 1 AND old_plan_id IS DISTINCT FROM plan_id
GROUP BY 1, 2, 3
"""


def plan_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and (old, new) billing plan: changes from an account's previous message, and accounts."""
    return plan.plan_changes_by_day(_records(spark, data_dir))


ACCOUNT_HISTORY_SQL = _FIRSTS_CTE + """
, moments AS (SELECT account_id, kafka_ts AS ts, attributes_account_status, billing_plan_category, billing_plan_id,
                     billing_plan_renewal_type,
                     {'a': attributes_account_status, 'b': billing_plan_category, 'c': billing_plan_id,
                      'd': billing_plan_renewal_type} AS state
              FROM facts JOIN firsts USING (kafka_partition, kafka_offset)
              QUALIFY row_number() OVER (PARTITION BY account_id, kafka_ts
                                         ORDER BY kafka_offset DESC, kafka_partition DESC) = 1),
  starts AS (SELECT * FROM moments
             WINDOW w AS (PARTITION BY account_id ORDER BY ts)
             QUALIFY row_number() OVER w = 1 OR lag(state) OVER w IS DISTINCT FROM state)
SELECT account_id, ts AS valid_from, lead(ts) OVER (PARTITION BY account_id ORDER BY ts) AS valid_to,
       attributes_account_status, billing_plan_category, billing_plan_id, billing_plan_renewal_type
FROM starts
"""


# Answer of the streaming job that watches for silent accounts.
SILENT_ACCOUNTS_SQL = _FIRSTS_CTE + """
, moments AS (SELECT account_id, kafka_ts AS ts, count(*) AS n FROM facts JOIN firsts USING (kafka_partition, kafka_offset) GROUP BY 1, 2),
  gaps AS (SELECT account_id, ts AS silent_from, lead(ts) OVER w AS silent_until, CAST(sum(n) OVER w AS BIGINT) AS n_messages
           FROM moments WINDOW w AS (PARTITION BY account_id ORDER BY ts))
SELECT * FROM gaps
WHERE coalesce(silent_until, (SELECT max(kafka_ts) FROM user_records)) >= silent_from + INTERVAL 48 HOUR
"""
