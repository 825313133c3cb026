"""Column expressions that read the JSON envelope of feed records.

A feed value is parsed once with ``from_json`` into a struct whose fields are
VARIANT. That keeps the exact JSON type of every field, so a tag given as a
number is told apart from one given as a string, and a time given as a string
from one given as an integer, while the JSON reader still takes the last
occurrence of a repeated field. Text that is not one JSON object gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

TRANSACTION_EVENT_FIELDS = ("id", "created_at", "event", "transactionId", "accountId", "userId")
USER_EVENT_FIELDS = ("id", "created_at", "event", "email", "ipAddress")

# Reasons a record is rejected, in the order they are checked.
OK = "OK"
NOT_JSON = "NOT_JSON"
NO_EVENT = "NO_EVENT"
OTHER_EVENT = "OTHER_EVENT"
NO_TRANSACTION_ID = "NO_TRANSACTION_ID"
BAD_TIME = "BAD_TIME"


def with_envelope(records: DataFrame, fields: Sequence[str], value: str = "value", name: str = "_env") -> DataFrame:
    """The records with their parsed JSON object: a struct of VARIANT fields, null for any other text.

    The value is read as the first of two array elements. The second holds the
    value's length, so text after the object, a second object and an array are
    told apart from one object. The parsed array passes through ``explode``,
    which keeps the planner from parsing again for every field that is read.
    """
    ddl = "ARRAY<STRUCT<" + ", ".join(f"`{f}`: VARIANT" for f in fields) + ", `__end`: BIGINT>>"
    text = F.concat(F.lit("["), F.col(value), F.lit(',{"__end":'), F.length(value), F.lit("}]"))
    parsed = F.from_json(text, ddl, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size("_parsed") == 2) & (F.get("_parsed", F.lit(1))["__end"] == F.length(value))
    return records.select("*", F.explode(F.array(parsed)).alias("_parsed")).withColumn(
        name, F.when(whole, F.get("_parsed", F.lit(0)))).drop("_parsed")


def with_typed_fields(parsed: DataFrame, kept: Sequence[str], fields: Sequence[Column]) -> DataFrame:
    """The ``kept`` columns and the fields read from the parsed object.

    The fields pass through ``inline``, not a plain ``select``. The planner takes
    every VARIANT for kilobytes, so a ``select`` that drops them seems to leave
    next to nothing of a feed, and a join would broadcast all of its events.
    """
    return parsed.select(*kept, F.inline(F.array(F.struct(*fields))))


def is_object(env: Column) -> Column:
    """True when the parsed value was a JSON object."""
    return env.isNotNull()


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def is_integer(v: Column) -> Column:
    """A JSON integer that fits a 64-bit long."""
    return F.coalesce(F.schema_of_variant(v) == F.lit("BIGINT"), F.lit(False))


def string_value(v: Column) -> Column:
    """The field as text when it is a JSON string, else null."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def scalar_text(v: Column) -> Column:
    """The field as text (numbers and booleans rendered), null when missing or JSON null."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))


def long_value(v: Column) -> Column:
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def event_tag(env: Column) -> Column:
    """The ``event`` field when the value is an object and the tag is a string."""
    return F.when(is_object(env), string_value(env["event"]))


def status(env: Column, event_name: str, require_transaction_id: bool) -> Column:
    """First failing check of a record, or ``OK``."""
    tag = string_value(env["event"])
    checks = F.when(~is_object(env), F.lit(NOT_JSON)) \
        .when(tag.isNull(), F.lit(NO_EVENT)) \
        .when(tag != F.lit(event_name), F.lit(OTHER_EVENT))
    if require_transaction_id:
        checks = checks.when(~is_string(env["transactionId"]), F.lit(NO_TRANSACTION_ID))
    return checks.when(~is_integer(env["created_at"]), F.lit(BAD_TIME)).otherwise(F.lit(OK))
