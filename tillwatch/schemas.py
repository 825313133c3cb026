"""Fixed schemas of the stored tables, landed feeds and outputs.

Every reader passes one of these schemas explicitly, so no job depends on
schema inference and a drifted file fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, L, B = T.StringType(), T.TimestampType(), T.DoubleType(), T.LongType(), T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COUNTRIES = _struct(("ordinal", T.ShortType()), ("name", S))

APP_USERS = _struct(("id", S), ("created_at", TS), ("updated_at", TS), ("email", S), ("password", S))

ACCOUNTS = _struct(("id", S), ("created_at", TS), ("updated_at", TS), ("user_id", S), ("balance", D))

POSTED_TRANSACTIONS = _struct(
    ("id", S), ("created_at", TS), ("updated_at", TS), ("user_id", S), ("account_id", S),
    ("amount", D), ("type", T.ShortType()), ("origin_country", T.ShortType()))

TRANSACTION_REQUESTS = _struct(
    ("id", S), ("seq", L), ("ts", TS), ("user_id", S), ("type", S), ("amount", D),
    ("origin_country", S))

SIGNUP_REQUESTS = _struct(
    ("id", S), ("seq", L), ("ts", TS), ("email", S), ("has_password", B),
    ("headers", T.MapType(S, S)), ("remote_addr", S))

# Landed records of a topic: the broker position, key, JSON value and append time.
FEED = _struct(("offset", L), ("partition", T.IntegerType()), ("topic", S), ("key", S),
               ("value", S), ("timestamp", TS))

OUTBOX_EVENTS = _struct(("id", S), ("created_at", L), ("payload", S), ("topic", S), ("key", S),
                        ("published", B))

TABLES = {
    "countries": COUNTRIES,
    "app_users": APP_USERS,
    "accounts": ACCOUNTS,
    "posted_transactions": POSTED_TRANSACTIONS,
    "transaction_requests": TRANSACTION_REQUESTS,
    "signup_requests": SIGNUP_REQUESTS,
    "transaction_feed": FEED,
    "user_feed": FEED,
    "outbox_events": OUTBOX_EVENTS,
}

# One alert table shared by every rule, batch and streaming.
ALERT = T.StructType([
    T.StructField("key", S, True),
    T.StructField("reason", S, False),
    T.StructField("user_id", S, True),
    T.StructField("window_start", TS, True),
    T.StructField("window_end", TS, True),
    T.StructField("related_transactions", T.ArrayType(S, False), False),
    T.StructField("related_emails", T.ArrayType(S, False), False),
    T.StructField("related_locations", T.ArrayType(S, False), False),
])
ALERT_COLUMNS = [f.name for f in ALERT.fields]
