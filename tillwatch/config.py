"""Rule parameters and fixed vocabularies."""

from __future__ import annotations

from dataclasses import dataclass

# Alert reasons, in the order the rules are described.
HIGH_VALUE = "HIGH_TRANSACTION_VALUE"
VELOCITY = "HIGH_TRANSACTION_VELOCITY"
GEO_VELOCITY = "IMPOSSIBLE_GEOGRAPHIC_VELOCITY"
SUSPICIOUS_SIGNUP = "SUSPICIOUS_SIGNUP"
REASONS = (HIGH_VALUE, VELOCITY, GEO_VELOCITY, SUSPICIOUS_SIGNUP)

# Event type tags carried in the "event" field of every feed record.
TRANSACTION_CREATED = "TransactionCreatedEvent"
USER_CREATED = "UserCreatedEvent"

# Topic names: the lower-case entity name followed by "-events".
TRANSACTION_TOPIC = "transaction-events"
USER_TOPIC = "user-events"
ALERT_TOPIC = "fraud-alerts"

# Transaction type enum, stored by ordinal: 0 = CREDIT, 1 = DEBIT.
TRANSACTION_TYPES = ("CREDIT", "DEBIT")

# Request headers that may carry the client address, tried in this order.
CLIENT_IP_HEADERS = (
    "X-Forwarded-For",
    "Proxy-Client-IP",
    "WL-Proxy-Client-IP",
    "HTTP_X_FORWARDED_FOR",
    "HTTP_X_FORWARDED",
    "HTTP_X_CLUSTER_CLIENT_IP",
    "HTTP_CLIENT_IP",
    "HTTP_FORWARDED_FOR",
    "HTTP_FORWARDED",
    "HTTP_VIA",
    "REMOTE_ADDR",
)

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds and window sizes of the four fraud rules.

    ``bucket_factor`` and ``min_bucket_ms`` size the time buckets that split a
    key's history for the sliding windows (see ``operators.windows``): a key
    is processed as independent chunks of ``max(size * bucket_factor,
    min_bucket_ms)`` milliseconds, each with ``size`` ms of overlap copied from
    the chunk before. Smaller buckets spread a hot key over more tasks at the
    price of more copied rows.

    ``state_slots`` and ``state_bucket_ms`` size the state groups of the alert
    stream: each time bucket holds that many groups, which share its keys. Take
    at least as many slots as the cluster has cores; a stream that has started
    must keep both.
    """

    high_value_threshold: float = 200_000.0
    velocity_threshold: int = 5
    velocity_window_ms: int = MINUTE_MS
    geo_min_countries: int = 2
    geo_window_ms: int = 30 * MINUTE_MS
    signup_threshold: int = 3
    signup_window_ms: int = DAY_MS
    bucket_factor: int = 8
    min_bucket_ms: int = HOUR_MS
    state_slots: int = 32
    state_bucket_ms: int = DAY_MS

    def bucket_ms(self, size_ms: int) -> int:
        return max(size_ms * self.bucket_factor, self.min_bucket_ms, size_ms + 1)


DEFAULT_RULES = RuleConfig()
