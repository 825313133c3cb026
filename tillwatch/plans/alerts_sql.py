"""Expected-result SQL for the alert queries, for DuckDB over the tables as views.

These state the same results by a different method (a range self-join per
window instead of a sliding frame) and serve as test oracles. The tables are
registered as views named like the Parquet files.
"""

# Decoded TransactionCreatedEvent rows of the transaction feed.
DECODED_TRANSACTION_EVENTS_CTE = """
tx_json AS (SELECT topic, "partition", "offset", "timestamp", try(json(value)) AS j FROM transaction_feed),
tx_events AS (
  SELECT topic, "partition", "offset", "timestamp", j->>'id' AS event_id, j->>'transactionId' AS transaction_id,
         j->>'accountId' AS account_id, j->>'userId' AS user_id,
         CAST(j->>'created_at' AS BIGINT) AS created_ms
  FROM tx_json
  WHERE json_type(j) = 'OBJECT' AND json_type(j->'event') = 'VARCHAR'
    AND j->>'event' = 'TransactionCreatedEvent'
    AND json_type(j->'transactionId') = 'VARCHAR'
    AND json_type(j->'created_at') IN ('UBIGINT', 'BIGINT'))
"""

# Decoded UserCreatedEvent rows of the user feed.
DECODED_USER_EVENTS_CTE = """
us_json AS (SELECT topic, "partition", "offset", "timestamp", try(json(value)) AS j FROM user_feed),
us_events AS (
  SELECT topic, "partition", "offset", "timestamp", j->>'id' AS event_id, j->>'email' AS email,
         j->>'ipAddress' AS ip_address, CAST(j->>'created_at' AS BIGINT) AS created_ms
  FROM us_json
  WHERE json_type(j) = 'OBJECT' AND json_type(j->'event') = 'VARCHAR'
    AND j->>'event' = 'UserCreatedEvent'
    AND json_type(j->'created_at') IN ('UBIGINT', 'BIGINT'))
"""

STORED_CTE = """
stored AS (
  SELECT p.id, epoch_us(p.created_at) // 1000 AS created_ms, p.user_id, p.account_id, p.amount,
         CASE p.type WHEN 0 THEN 'CREDIT' WHEN 1 THEN 'DEBIT' END AS type, c.name AS origin_country
  FROM posted_transactions p LEFT JOIN countries c ON c.ordinal = p.origin_country)
"""

FEED_DEBITS_CTE = DECODED_TRANSACTION_EVENTS_CTE + "," + STORED_CTE + """,
debits AS (
  SELECT s.user_id AS key, e.transaction_id, e.created_ms AS t_ms, s.amount, s.origin_country
  FROM tx_events e JOIN stored s ON s.id = e.transaction_id
  WHERE s.type = 'DEBIT' AND s.user_id IS NOT NULL)
"""

STORED_DEBITS_CTE = STORED_CTE + """,
debits AS (
  SELECT user_id AS key, id AS transaction_id, created_ms AS t_ms, amount, origin_country
  FROM stored WHERE type = 'DEBIT' AND user_id IS NOT NULL)
"""

SIGNUPS_CTE = DECODED_USER_EVENTS_CTE + """,
signups AS (SELECT ip_address AS key, created_ms AS t_ms, email FROM us_events WHERE ip_address IS NOT NULL)
"""


def _ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


def high_value(source: str = "debits") -> str:
    return f"""
SELECT key, 'HIGH_TRANSACTION_VALUE' AS reason, key AS user_id, {_ts('t_ms')} AS window_start,
       {_ts('t_ms')} AS window_end, [transaction_id] AS related_transactions,
       []::VARCHAR[] AS related_emails, []::VARCHAR[] AS related_locations
FROM {source} WHERE amount > 200000 AND NOT isnan(amount)"""


def _anchors(source: str, size: int, mode: str) -> str:
    if mode == "trailing":
        return f"SELECT DISTINCT key, t_ms AS e FROM {source}"
    return (f"SELECT DISTINCT key, t_ms AS e FROM {source} UNION "
            f"SELECT DISTINCT key, t_ms + {size + 1} AS e FROM {source}")


def velocity(source: str = "debits", mode: str = "trailing") -> str:
    return f"""
SELECT a.key, 'HIGH_TRANSACTION_VELOCITY' AS reason, a.key AS user_id, {_ts('a.e - 60000')} AS window_start,
       {_ts('a.e')} AS window_end, list_sort(list_distinct(list(d.transaction_id))) AS related_transactions,
       []::VARCHAR[] AS related_emails, []::VARCHAR[] AS related_locations
FROM ({_anchors(source, 60000, mode)}) a JOIN {source} d ON d.key = a.key AND d.t_ms BETWEEN a.e - 60000 AND a.e
GROUP BY a.key, a.e HAVING count(DISTINCT d.transaction_id) >= 5"""


def geo(source: str = "debits", mode: str = "trailing") -> str:
    return f"""
SELECT a.key, 'IMPOSSIBLE_GEOGRAPHIC_VELOCITY' AS reason, a.key AS user_id,
       {_ts('a.e - 1800000')} AS window_start, {_ts('a.e')} AS window_end,
       list_sort(list_distinct(list(d.transaction_id))) AS related_transactions,
       []::VARCHAR[] AS related_emails, list_sort(list_distinct(list(d.origin_country))) AS related_locations
FROM ({_anchors(source, 1800000, mode)}) a JOIN {source} d ON d.key = a.key AND d.t_ms BETWEEN a.e - 1800000 AND a.e
GROUP BY a.key, a.e HAVING count(DISTINCT d.origin_country) >= 2"""


def signup(source: str = "signups", mode: str = "trailing") -> str:
    return f"""
SELECT a.key, 'SUSPICIOUS_SIGNUP' AS reason, NULL::VARCHAR AS user_id, {_ts('a.e - 86400000')} AS window_start,
       {_ts('a.e')} AS window_end, []::VARCHAR[] AS related_transactions,
       list_sort(list_distinct(list(d.email))) AS related_emails, []::VARCHAR[] AS related_locations
FROM ({_anchors(source, 86400000, mode)}) a JOIN {source} d ON d.key = a.key AND d.t_ms BETWEEN a.e - 86400000 AND a.e
GROUP BY a.key, a.e HAVING count(DISTINCT d.email) >= 3"""


HIGH_VALUE_ALERTS = "WITH " + FEED_DEBITS_CTE + high_value()
VELOCITY_ALERTS = "WITH " + FEED_DEBITS_CTE + velocity()
VELOCITY_ALERTS_ALL_WINDOWS = "WITH " + FEED_DEBITS_CTE + velocity(mode="all")
GEO_VELOCITY_ALERTS = "WITH " + FEED_DEBITS_CTE + geo()
GEO_VELOCITY_ALERTS_ALL_WINDOWS = "WITH " + FEED_DEBITS_CTE + geo(mode="all")
SIGNUP_ALERTS = "WITH " + SIGNUPS_CTE + signup()
SIGNUP_ALERTS_ALL_WINDOWS = "WITH " + SIGNUPS_CTE + signup(mode="all")

FEED_ALERTS = ("WITH " + FEED_DEBITS_CTE + "," + SIGNUPS_CTE + high_value() + " UNION ALL "
               + velocity() + " UNION ALL " + geo() + " UNION ALL " + signup())

STORED_ALERTS = ("WITH " + STORED_DEBITS_CTE + "," + SIGNUPS_CTE + high_value() + " UNION ALL "
                 + velocity() + " UNION ALL " + geo() + " UNION ALL " + signup())

SLIDING_DISTINCT_SETS = """
WITH r AS (SELECT user_id, epoch_us(created_at) // 1000 AS t, id, origin_country
           FROM posted_transactions WHERE user_id IS NOT NULL),
a AS (SELECT DISTINCT user_id, t FROM r)
SELECT a.user_id, a.t AS window_end_ms, list_sort(list_distinct(list(r.id))) AS ids,
       coalesce(list_sort(list_distinct(list(r.origin_country))), []::SMALLINT[]) AS countries
FROM a JOIN r ON r.user_id = a.user_id AND r.t BETWEEN a.t - 300000 AND a.t
GROUP BY a.user_id, a.t
"""

ENRICH_TRANSACTION_EVENTS = "WITH " + DECODED_TRANSACTION_EVENTS_CTE + "," + STORED_CTE + """
SELECT e.event_id, e.transaction_id, make_timestamp(e.created_ms * 1000) AS event_time, s.user_id,
       s.account_id, s.amount, s.type, s.origin_country
FROM tx_events e JOIN stored s ON s.id = e.transaction_id
"""

DEBITS_BY_USER = "WITH " + FEED_DEBITS_CTE + "SELECT key, transaction_id, t_ms, amount, origin_country FROM debits"

EVENT_USER_MISMATCH = "WITH " + DECODED_TRANSACTION_EVENTS_CTE + """
SELECT DISTINCT e.event_id, e.transaction_id, e.user_id AS event_user_id, p.user_id AS stored_user_id
FROM tx_events e JOIN posted_transactions p ON p.id = e.transaction_id
WHERE e.user_id IS DISTINCT FROM p.user_id
"""

ORPHAN_TRANSACTION_EVENTS = "WITH " + DECODED_TRANSACTION_EVENTS_CTE + """
SELECT DISTINCT e.event_id, e.transaction_id, e.user_id, make_timestamp(e.created_ms * 1000) AS event_time
FROM tx_events e WHERE NOT EXISTS (SELECT 1 FROM posted_transactions p WHERE p.id = e.transaction_id)
"""

PROCESSING_TIME_ALERTS = ("WITH " + DECODED_TRANSACTION_EVENTS_CTE.replace(
    "CAST(j->>'created_at' AS BIGINT) AS created_ms", "epoch_us(\"timestamp\") // 1000 AS created_ms")
    + "," + STORED_CTE + """,
debits AS (
  SELECT s.user_id AS key, e.transaction_id, e.created_ms AS t_ms, s.amount, s.origin_country
  FROM tx_events e JOIN stored s ON s.id = e.transaction_id
  WHERE s.type = 'DEBIT' AND s.user_id IS NOT NULL),
""" + DECODED_USER_EVENTS_CTE.replace("CAST(j->>'created_at' AS BIGINT) AS created_ms",
                                      "epoch_us(\"timestamp\") // 1000 AS created_ms") + """,
signups AS (SELECT ip_address AS key, created_ms AS t_ms, email FROM us_events WHERE ip_address IS NOT NULL)
""" + velocity() + " UNION ALL " + geo() + " UNION ALL " + signup())
