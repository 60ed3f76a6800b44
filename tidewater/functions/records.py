"""Decoding, checking and flattening keyed JSON user messages with built-in variant functions.

A payload is parsed once into a VARIANT. Each field the checks or the facts need is then
extracted once, with its JSON type, into its own column (``extracted_fields``); every check,
fact column and outgoing message reads those columns, so no row parses or searches its
payload twice and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.columns import strip_ws

# Top-level fields every message must carry (absent or JSON null is a reject).
REQUIRED_FIELDS = ["accountId", "attributes", "billing_plan_category", "billing_plan_id",
                   "billing_plan_renewal_type", "is_mobile", "rule_key", "user_id", "variables", "visitor_id"]
# The nine attribute keys flattened into facts, in output order.
ATTRIBUTE_KEYS = ["account_id", "account_status", "billing_end_date", "billing_plan_id", "is_safari",
                  "is_windows", "last_name", "os", "user_id"]
# Attribute keys given a typed column; the others are text.
INT_ATTRIBUTES = {"billing_plan_id"}
BOOL_ATTRIBUTES = {"is_safari", "is_windows"}
BOOL_FIELDS = ["billing_plan_category", "is_mobile"]
STRING_FIELDS = ["billing_plan_renewal_type", "rule_key", "user_id", "visitor_id"]

# Reject reasons, in the order the checks run.
REASONS = ["null_value", "malformed_json", "missing_field", "wrong_type"]

# The next number outside of strings ($2), after what lies before it ($1).
BARE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _x(name: str) -> str:
    """Column holding the VARIANT of field ``name`` (``a.b`` for nested keys)."""
    return "__x_" + name.replace(".", "__")


def _t(name: str) -> str:
    """Column holding the JSON type of field ``name``."""
    return "__t_" + name.replace(".", "__")


def parse_payload(value_col: str = "record_value") -> tuple[Column, Column]:
    """(payload text, VARIANT of the array ``[payload, hash of the payload]``).

    The variant parser stops after the first complete value, so ``{..} {..}`` alone would pass as
    its first object. Closed by its own hash, a payload of more or less than one value never
    leaves that hash as the second element (see :func:`is_one_object`).
    """
    payload = F.col(value_col).cast("string")
    return payload, F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), F.xxhash64(payload), F.lit("]")))


def is_one_object(payload: str, v: str) -> Column:
    """Whether the payload text is exactly one JSON object."""
    closed = F.expr(f"try_variant_get(`{v}`, '$[1]', 'bigint')") == F.xxhash64(payload)
    return F.coalesce(closed & strip_ws(F.col(payload)).startswith("{"), F.lit(False))


def _get(v: str, path: str) -> Column:
    return F.expr(f"variant_get(`{v}`, '$[0].{path}')")


def extracted_fields(v: str) -> list[Column]:
    """Every field the checks and facts read, each extracted once, with its JSON type."""
    cols = []
    typed = ["accountId", "billing_plan_id", *BOOL_FIELDS, *STRING_FIELDS]
    for name in REQUIRED_FIELDS:
        x = _get(v, name)
        cols.append(x.alias(_x(name)))
        if name in typed:
            cols.append(F.schema_of_variant(x).alias(_t(name)))
    for key in ATTRIBUTE_KEYS:
        x = _get(v, f"attributes.{key}")
        cols += [x.alias(_x(f"attributes.{key}")), F.schema_of_variant(x).alias(_t(f"attributes.{key}"))]
    pv = _get(v, "variables.plugin_variable")
    cols += [pv.alias(_x("variables.plugin_variable")),
             F.schema_of_variant(pv).alias(_t("variables.plugin_variable")),
             F.expr(f"try_variant_get(`{v}`, '$[0].attributes', 'map<string,variant>') IS NOT NULL").alias("__attrs_ok"),
             F.forall(F.map_values(F.expr(f"try_variant_get(`{v}`, '$[0].variables', 'map<string,variant>')")),
                      lambda y: F.schema_of_variant(y) == "STRING").alias("__vars_ok")]
    return cols


def reject_reason(value_col: str, payload: str, v: str) -> Column:
    """The first failing check of a message, or NULL when it becomes a fact.

    Reads the columns of :func:`extracted_fields`.
    """
    value = F.col(value_col)
    missing = None
    for name in REQUIRED_FIELDS:
        x = F.col(_x(name))
        cond = x.isNull() | F.is_variant_null(x)
        missing = cond if missing is None else (missing | cond)
    plan_ok = (F.col(_t("billing_plan_id")) == "BIGINT") & F.variant_get(
        F.col(_x("billing_plan_id")), "$", "bigint").between(_INT_MIN, _INT_MAX)
    wrong = (F.col(_t("accountId")) != "BIGINT") | ~plan_ok
    for name in BOOL_FIELDS:
        wrong = wrong | (F.col(_t(name)) != "BOOLEAN")
    for name in STRING_FIELDS:
        wrong = wrong | (F.col(_t(name)) != "STRING")
    wrong = wrong | ~F.col("__attrs_ok") | ~F.coalesce(F.col("__vars_ok"), F.lit(False))
    return (F.when(value.isNull() | (F.octet_length(value) == 0), "null_value")
            .when(~is_one_object(payload, v), "malformed_json")
            .when(missing, "missing_field")
            .when(wrong, "wrong_type"))


def number_text(name: str) -> Column:
    """A number as the payload writes it, such as 1.50 or 1e3; a variant keeps its value only.

    The payload is parsed again with its numbers in quotes, so this serves the few that need it.
    """
    quoted = F.regexp_replace("payload", BARE_NUMBER, '$1"$2"')
    return F.variant_get(F.try_parse_json(quoted), f"$.{name}", "string")


def text_value(name: str) -> Column:
    """Map value as text: absent → '', JSON null → NULL, string → itself, other → its JSON text."""
    x, t = F.col(_x(name)), F.col(_t(name))
    return (F.when(x.isNull(), F.lit(""))
            .when(t == "VOID", F.lit(None).cast("string"))
            .when(t == "STRING", F.variant_get(x, "$", "string"))
            .when(t.rlike("^(DECIMAL|DOUBLE)") | (F.to_json(x) == "0"), number_text(name))  # 0 can be written -0
            .otherwise(F.to_json(x)))


def int_value(name: str) -> Column:
    """A JSON integer in int range, or text holding one; otherwise NULL."""
    x, t = F.col(_x(name)), F.col(_t(name))
    as_text = F.variant_get(x, "$", "string")
    as_long = F.variant_get(x, "$", "bigint")
    return (F.when(t == "BIGINT", F.when(as_long.between(_INT_MIN, _INT_MAX), as_long.cast("int")))
            .when((t == "STRING") & as_text.rlike(r"^\s*[+-]?[0-9]+\s*$"), strip_ws(as_text).try_cast("int")))


def bool_value(name: str) -> Column:
    """A JSON boolean, or text ``true``/``false`` (any case, trimmed); otherwise NULL."""
    x, t = F.col(_x(name)), F.col(_t(name))
    as_text = F.lower(strip_ws(F.variant_get(x, "$", "string")))
    return (F.when(t == "BOOLEAN", F.variant_get(x, "$", "boolean"))
            .when((t == "STRING") & as_text.isin("true", "false"), as_text == "true"))


def fact_columns(v: str) -> list[Column]:
    """The 17 fact fields of an accepted message, typed as the fact table stores them."""
    cols = [F.variant_get(F.col(_x("accountId")), "$", "bigint").alias("account_id")]
    for key in ATTRIBUTE_KEYS:
        name = f"attributes.{key}"
        if key in INT_ATTRIBUTES:
            c = int_value(name)
        elif key in BOOL_ATTRIBUTES:
            c = bool_value(name)
        else:
            c = text_value(name)
        cols.append(c.alias(f"attributes_{key}"))
    cols += [
        F.variant_get(F.col(_x("billing_plan_category")), "$", "boolean").alias("billing_plan_category"),
        F.variant_get(F.col(_x("billing_plan_id")), "$", "int").alias("billing_plan_id"),
        F.variant_get(F.col(_x("billing_plan_renewal_type")), "$", "string").alias("billing_plan_renewal_type"),
        F.variant_get(F.col(_x("is_mobile")), "$", "boolean").alias("is_mobile"),
        F.variant_get(F.col(_x("rule_key")), "$", "string").alias("rule_key"),
        text_value("variables.plugin_variable").alias("variables_plugin_variable"),
        F.variant_get(F.col(_x("visitor_id")), "$", "string").alias("visitor_id"),
    ]
    return cols


FACT_NAMES = (["account_id"] + [f"attributes_{k}" for k in ATTRIBUTE_KEYS]
              + ["billing_plan_category", "billing_plan_id", "billing_plan_renewal_type", "is_mobile",
                 "rule_key", "variables_plugin_variable", "visitor_id"])


def fact_message(v: str) -> Column:
    """The outgoing message: a 17-element JSON array.

    The ten map-derived elements keep the JSON value found, with its type; an absent key
    becomes the string ``""``. The others are the decoded top-level values.
    """
    empty = F.parse_json(F.lit('""'))
    elems = [F.col(_x("accountId"))]
    elems += [F.coalesce(F.col(_x(f"attributes.{k}")), empty) for k in ATTRIBUTE_KEYS]
    elems += [F.col(_x(n)) for n in ["billing_plan_category", "billing_plan_id", "billing_plan_renewal_type",
                                     "is_mobile", "rule_key"]]
    elems += [F.coalesce(F.col(_x("variables.plugin_variable")), empty), F.col(_x("visitor_id"))]
    return F.to_json(F.array(*elems))
