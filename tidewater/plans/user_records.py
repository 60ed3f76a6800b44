"""Keyed user messages: decode, reject, flatten to facts, encode outgoing messages, and the
batch reports over them.

Decoding, checking and flattening work the same on a batch DataFrame and on a streaming one.
The reports that order messages by offset (resends, lateness, status changes) are batch plans;
the streaming jobs keep the equivalent state themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import account_key
from tidewater.functions.records import (FACT_NAMES, extracted_fields, fact_columns, fact_message, parse_payload,
                                         reject_reason)
from tidewater.operators.ranking import top_per_group

MESSAGE_ID = ["kafka_partition", "kafka_offset"]
FACT_COLUMNS = MESSAGE_ID + ["message_key"] + FACT_NAMES


def decode(records: DataFrame) -> DataFrame:
    """Parse every message once: adds ``payload``, the parsed ``__v``, each field the checks
    and facts read (see ``extracted_fields``), and ``reason`` (NULL if accepted).

    The parsed row comes out of a one-element generator. Spark pushes filters through plain
    projections by substituting their expressions, which would repeat the JSON parse in every
    field a later filter or projection reads; it cannot push them below a generator, so each
    payload is parsed exactly once. Field extraction stays an ordinary projection above it.
    """
    # An object with a repeated key is still one JSON object; its last value counts.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payload, parsed = parse_payload("record_value")
    base = records.withColumn("payload", payload).withColumn("__v", parsed)
    row = F.struct(*[F.col(c) for c in base.columns])
    parsed_once = base.select(F.inline(F.array(row)))
    return (parsed_once.select("*", *extracted_fields("__v"))
            .withColumn("reason", reject_reason("record_value", "payload", "__v")))


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted messages flattened: message id, key, the 17 fact fields, and ``kafka_ts``."""
    ok = decoded.where(F.col("reason").isNull())
    return ok.select(*MESSAGE_ID, account_key("record_key").alias("message_key"), *fact_columns("__v"),
                     "kafka_ts", "record_key", "record_value")


def user_facts(records: DataFrame) -> DataFrame:
    """One fact row per accepted message."""
    return accepted(decode(records)).select(*FACT_COLUMNS)


def rejected_user_records(records: DataFrame) -> DataFrame:
    """One row per rejected message with its payload text and the first failing check."""
    return (decode(records).where(F.col("reason").isNotNull())
            .select(*MESSAGE_ID, "record_key", "payload", "reason"))


def fact_messages(records: DataFrame) -> DataFrame:
    """The outgoing message of each accepted message: input key and a 17-element JSON array."""
    return (decode(records).where(F.col("reason").isNull())
            .select(*MESSAGE_ID, F.col("record_key").alias("fact_key"), fact_message("__v").alias("fact_value")))


def copy_digests() -> list[Column]:
    """SHA-256 of a message's key and value; NULL gets its own text, so two NULLs match."""
    return [F.coalesce(F.sha2(F.col(f"record_{c}"), 256), F.lit("null")).alias(f"__{c}_digest") for c in ["key", "value"]]


def first_copies(digests: DataFrame) -> DataFrame:
    """Ids of the messages that stay when producer resends are dropped: of messages with
    byte-identical key and value in one partition, the one with the smallest offset.

    Works on digests (``copy_digests``), so no payload is shuffled or sorted.
    """
    return (digests.groupBy("kafka_partition", "__key_digest", "__value_digest")
            .agg(F.min("kafka_offset").alias("kafka_offset")).select(*MESSAGE_ID))


def first_copy_facts(records: DataFrame) -> DataFrame:
    """Facts with their producer time, without producer resends."""
    firsts = first_copies(records.select(*MESSAGE_ID, *copy_digests()))
    return accepted(decode(records)).select(*FACT_COLUMNS, "kafka_ts").join(firsts, MESSAGE_ID, "left_semi")


def dedup_user_facts(records: DataFrame) -> DataFrame:
    return first_copy_facts(records).select(*FACT_COLUMNS)


def key_mismatches(records: DataFrame) -> DataFrame:
    """Accepted messages whose key is missing or names another account than the payload."""
    f = user_facts(records)
    return (f.where(F.col("message_key").isNull() | (F.col("message_key") != F.col("account_id")))
            .select(*MESSAGE_ID, "message_key", "account_id"))


def plan_mix_by_day(records: DataFrame) -> DataFrame:
    """Messages and distinct accounts per producer day, renewal type and billing plan."""
    a = accepted(decode(records))
    return (a.groupBy(F.to_date("kafka_ts").alias("day"), "billing_plan_renewal_type", "billing_plan_id")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.countDistinct("account_id").alias("n_accounts")))


def latest_facts(facts: DataFrame) -> DataFrame:
    """Each account's latest fact: greatest offset, ties to the greatest partition."""
    best = top_per_group(facts, ["account_id"], [F.col("kafka_offset").desc(), F.col("kafka_partition").desc()])
    return best.select("account_id", *MESSAGE_ID, *[c for c in FACT_NAMES if c != "account_id"])


def fact_users_latest(records: DataFrame) -> DataFrame:
    return latest_facts(user_facts(records))


def account_status_counts(latest: DataFrame) -> DataFrame:
    """Accounts per latest account status ('' for absent, NULL for JSON null)."""
    return latest.groupBy("attributes_account_status").agg(F.count(F.lit(1)).alias("n_accounts"))


def account_message_counts(facts_with_ts: DataFrame) -> DataFrame:
    """Per account: accepted messages, distinct visitors, first and last producer time."""
    return facts_with_ts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("visitor_id").alias("n_visitors"),
        F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts"))


def distinct_accounts_by_day_approx(facts_with_ts: DataFrame, lg_registers: int = 12) -> DataFrame:
    """Messages (exact) and distinct accounts (HyperLogLog sketch) per producer day."""
    return facts_with_ts.groupBy(F.to_date("kafka_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_registers)).alias("n_accounts_approx"))


def reject_counts(rejected_with_ts: DataFrame) -> DataFrame:
    """Rejected messages per reason with the first and last producer time."""
    return rejected_with_ts.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts"))


def message_counts_by_window(decoded: DataFrame, width: str = "10 minutes") -> DataFrame:
    """All and accepted messages per window of producer time, aligned to whole hours."""
    w = F.window("kafka_ts", width)
    return (decoded.groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("reason").isNull()).alias("n_accepted"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "n_messages", "n_accepted"))


def late_user_records(records: DataFrame, lag_seconds: int = 3600, block: int = 100_000) -> DataFrame:
    """Messages whose producer time is more than ``lag_seconds`` behind an earlier message of
    their partition.

    The running maximum over offsets is computed in blocks of ``block`` offsets: the maximum
    of all earlier blocks (a window over one row per block) combined with a running maximum
    inside the block, so no task orders a whole topic partition.
    """
    base = records.select("kafka_partition", "kafka_offset", "kafka_ts",
                          F.floor(F.col("kafka_offset") / F.lit(block)).alias("__blk"))
    per_block = base.groupBy("kafka_partition", "__blk").agg(F.max("kafka_ts").alias("__bmax"))
    earlier_blocks = Window.partitionBy("kafka_partition").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("__prev", F.max("__bmax").over(earlier_blocks)).drop("__bmax")
    inside = Window.partitionBy("kafka_partition", "__blk").orderBy("kafka_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    with_max = (base.withColumn("__in", F.max("kafka_ts").over(inside))
                .join(per_block, ["kafka_partition", "__blk"], "left")
                .withColumn("max_earlier_ts", F.greatest("__in", "__prev")))
    late = with_max.where(F.col("kafka_ts") < F.col("max_earlier_ts") - F.make_dt_interval(secs=F.lit(lag_seconds)))
    return late.select("kafka_partition", "kafka_offset", "kafka_ts", "max_earlier_ts",
                       F.timestamp_diff("SECOND", "kafka_ts", "max_earlier_ts").cast("long").alias("lag_seconds"))


def with_previous(rows: DataFrame, order: list[str], block: Column) -> DataFrame:
    """Add ``previous``, a struct holding the ``state`` of the account's row before in ``order``
    (NULL for its first row).

    Rows are ordered inside each account's ``block`` only, a value that rises with ``order``; a
    block's first row looks back to the last row of the account's block before, one small row per
    block. An account that sends a large share of all messages is thus never ordered in one task.
    """
    return _with_neighbour(rows, order, block, "previous", F.lag, F.max)


def with_next(rows: DataFrame, order: list[str], block: Column) -> DataFrame:
    """Add ``next``, the ``state`` of the account's row after, in the way of :func:`with_previous`."""
    return _with_neighbour(rows, order, block, "next", F.lead, F.min)


def _with_neighbour(rows: DataFrame, order: list[str], block: Column, name: str, step: Callable, edge: Callable) -> DataFrame:
    rows = rows.withColumn("__blk", block)
    inside = Window.partitionBy("account_id", "__blk").orderBy(*order)
    nearest = edge(F.struct(*order, "state"))
    beyond = step(F.struct(F.col("nearest.state").alias("state"))).over(Window.partitionBy("account_id").orderBy("__blk"))
    blocks = (rows.groupBy("account_id", "__blk").agg(nearest.alias("nearest"))
              .select("account_id", "__blk", beyond.alias("__beyond")))
    return (rows.withColumn("__inside", step(F.struct("state")).over(inside)).join(blocks, ["account_id", "__blk"])
            .withColumn(name, F.coalesce("__inside", "__beyond")).drop("__blk", "__inside", "__beyond"))


def _changes_by_day(rows: DataFrame, old: str, new: str) -> DataFrame:
    changed = rows.where(F.col("previous").isNotNull() & ~F.col("previous.state").eqNullSafe(F.col("state")))
    return (changed.groupBy(F.to_date("kafka_ts").alias("day"), F.col("previous.state").alias(old),
                            F.col("state").alias(new))
            .agg(F.count(F.lit(1)).alias("n_changes"), F.countDistinct("account_id").alias("n_accounts")))


def account_status_changes(records: DataFrame, block: int = 100_000) -> DataFrame:
    """Per producer day and (old, new) account status: how many accepted messages changed an
    account's status from its previous message, and for how many accounts.

    Messages are ordered by offset, then partition, in blocks of ``block`` offsets.
    """
    facts = accepted(decode(records)).select("account_id", *MESSAGE_ID, "kafka_ts",
                                             F.col("attributes_account_status").alias("state"))
    rows = with_previous(facts, ["kafka_offset", "kafka_partition"], F.floor(F.col("kafka_offset") / F.lit(block)))
    return _changes_by_day(rows, "old_status", "new_status")


def plan_changes_by_day(records: DataFrame) -> DataFrame:
    """Per producer day and (old, new) billing plan: messages that changed an account's plan, and
    the accounts that made them.

    Resends are dropped, and messages are ordered by producer time, so a late one takes its place.
    """
    facts = first_copy_facts(records).select("account_id", *MESSAGE_ID, "kafka_ts", F.col("billing_plan_id").alias("state"))
    rows = with_previous(facts, ["kafka_ts", "kafka_offset", "kafka_partition"], F.date_trunc("HOUR", "kafka_ts"))
    return _changes_by_day(rows, "old_plan_id", "new_plan_id")


HISTORY_STATE = ["attributes_account_status", "billing_plan_category", "billing_plan_id", "billing_plan_renewal_type"]


def _dealt_by_hour(rows: DataFrame) -> DataFrame:
    """Add ``hour`` and shuffle by account and hour once, for all steps that group or order an account's hour."""
    return rows.withColumn("hour", F.date_trunc("HOUR", "kafka_ts")).repartition("account_id", "hour")


def account_periods(facts: DataFrame) -> DataFrame:
    """Each account's plan and status history as dated periods without gaps or overlaps.

    ``facts`` hold account_id, the message id, kafka_ts and the ``HISTORY_STATE`` columns. Messages
    count in order of producer time; of several at one time only that with the greatest offset,
    then partition. A period lasts from the first message with a state to the first with another;
    the account's last period stays open (``valid_to`` NULL).
    """
    latest = F.max(F.struct("kafka_offset", "kafka_partition", F.struct(*HISTORY_STATE).alias("state")))
    moments = (_dealt_by_hour(facts.select("account_id", "kafka_ts", *MESSAGE_ID, *HISTORY_STATE))
               .groupBy("account_id", "hour", "kafka_ts").agg(latest.alias("m"))
               .select("account_id", "hour", "kafka_ts", F.col("m.state").alias("state")))
    starts = (with_previous(moments, ["kafka_ts"], F.col("hour"))
              .where(F.col("previous").isNull() | ~F.col("previous.state").eqNullSafe(F.col("state")))
              .select("account_id", "kafka_ts", F.struct(F.col("kafka_ts").alias("valid_from"), "state").alias("state")))
    # Each start closes the period before it; the last start of an account opens its current one.
    return with_next(_dealt_by_hour(starts), ["kafka_ts"], F.col("hour")).select(
        "account_id", "state.valid_from", F.col("next.state.valid_from").alias("valid_to"), "state.state.*")


def account_gaps(facts: DataFrame, hours: int = 48) -> DataFrame:
    """Stretches of ``hours`` or more between an account's messages, and the open one after its last message.

    Columns: account_id, silent_from, silent_until (NULL after the last message), n_messages up to silent_from.
    Such a gap never lies within one hour, so only one row per account and hour is put in order.
    """
    blocks = facts.groupBy("account_id", F.date_trunc("HOUR", "kafka_ts").alias("hour")).agg(
        F.min("kafka_ts").alias("first"), F.max("kafka_ts").alias("silent_from"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("account_id").orderBy("hour")
    gaps = blocks.select("account_id", "silent_from", F.lead("first").over(in_order).alias("silent_until"),
                         F.sum("n").over(in_order).alias("n_messages"))
    return gaps.where(F.col("silent_until").isNull() | lasts("silent_until", hours))


def lasts(until: str, hours: int) -> Column:
    """Whether the silence from ``silent_from`` has lasted ``hours`` at ``until``."""
    return F.col(until) >= F.col("silent_from") + F.make_dt_interval(hours=F.lit(hours))
