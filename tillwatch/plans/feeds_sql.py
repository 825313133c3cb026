"""Expected-result SQL for the feed queries, for DuckDB over the tables as views."""

from tillwatch.plans.alerts_sql import DECODED_TRANSACTION_EVENTS_CTE, DECODED_USER_EVENTS_CTE


def _status(table: str, event: str, with_tx: bool) -> str:
    tx_check = ("WHEN json_type(j->'transactionId') IS DISTINCT FROM 'VARCHAR' THEN 'NO_TRANSACTION_ID'"
                if with_tx else "")
    return f"""
SELECT "partition", "offset", j,
  CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'NOT_JSON'
       WHEN json_type(j->'event') IS DISTINCT FROM 'VARCHAR' THEN 'NO_EVENT'
       WHEN j->>'event' <> '{event}' THEN 'OTHER_EVENT'
       {tx_check}
       WHEN json_type(j->'created_at') IS NULL OR json_type(j->'created_at') NOT IN ('UBIGINT', 'BIGINT')
         THEN 'BAD_TIME'
       ELSE 'OK' END AS status
FROM (SELECT "partition", "offset", try(json(value)) AS j FROM {table})"""


FEED_INGEST_TRANSACTIONS = f"""
SELECT "partition", "offset", status,
  CASE WHEN status = 'OK' THEN j->>'id' END AS event_id,
  CASE WHEN status = 'OK' THEN j->>'transactionId' END AS transaction_id,
  CASE WHEN status = 'OK' THEN j->>'accountId' END AS account_id,
  CASE WHEN status = 'OK' THEN j->>'userId' END AS user_id,
  CASE WHEN status = 'OK' THEN CAST(j->>'created_at' AS BIGINT) END AS created_ms
FROM ({_status('transaction_feed', 'TransactionCreatedEvent', True)})
"""

FEED_INGEST_USERS = f"""
SELECT "partition", "offset", status,
  CASE WHEN status = 'OK' THEN j->>'id' END AS event_id,
  CASE WHEN status = 'OK' THEN j->>'email' END AS email,
  CASE WHEN status = 'OK' THEN j->>'ipAddress' END AS ip_address,
  CASE WHEN status = 'OK' THEN CAST(j->>'created_at' AS BIGINT) END AS created_ms
FROM ({_status('user_feed', 'UserCreatedEvent', False)})
"""

DECODE_TRANSACTION_EVENTS = "WITH " + DECODED_TRANSACTION_EVENTS_CTE + """
SELECT "partition", "offset", event_id, transaction_id, account_id, user_id,
       make_timestamp(created_ms * 1000) AS event_time FROM tx_events"""

DECODE_USER_EVENTS = "WITH " + DECODED_USER_EVENTS_CTE + """
SELECT "partition", "offset", event_id, email, ip_address, make_timestamp(created_ms * 1000) AS event_time
FROM us_events"""

ROUTE_FEED_BY_EVENT_TYPE = """
SELECT topic, "partition", "offset", value FROM (
  SELECT *, try(json(value)) AS j, 'TransactionCreatedEvent' AS wanted FROM transaction_feed
  UNION ALL
  SELECT *, try(json(value)) AS j, 'UserCreatedEvent' AS wanted FROM user_feed)
WHERE json_type(j) = 'OBJECT' AND json_type(j->'event') = 'VARCHAR' AND j->>'event' = wanted
"""

FEED_EVENT_CENSUS = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM (
             SELECT * FROM transaction_feed UNION ALL SELECT * FROM user_feed)),
p AS (SELECT topic, try(json(value)) AS j FROM r)
SELECT topic,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j->'event') = 'VARCHAR' THEN j->>'event' END AS event_tag,
  count(*) AS records,
  count(DISTINCT CASE WHEN json_type(j) = 'OBJECT' AND json_type(j->'id') = 'VARCHAR' THEN j->>'id' END)
    AS distinct_event_ids
FROM p GROUP BY ALL
"""

_BOTH_DECODED = "WITH " + DECODED_TRANSACTION_EVENTS_CTE + "," + DECODED_USER_EVENTS_CTE + """,
ev AS (
  SELECT topic, "partition", "offset", "timestamp", event_id, created_ms FROM tx_events
  UNION ALL
  SELECT topic, "partition", "offset", "timestamp", event_id, created_ms FROM us_events)
"""

FEED_REDELIVERIES = _BOTH_DECODED + """
SELECT topic, event_id, count(DISTINCT ("partition", "offset")) AS deliveries,
       min("timestamp") AS first_append, max("timestamp") AS last_append
FROM ev WHERE event_id IS NOT NULL GROUP BY topic, event_id HAVING count(DISTINCT ("partition", "offset")) >= 2
"""

FEED_DELIVERY_DELAY = _BOTH_DECODED + """,
pos AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", created_ms FROM ev)
SELECT topic, make_timestamp(((epoch_us("timestamp") // 1000) // 3600000) * 3600000 * 1000) AS hour,
       count(*) AS events,
       count(*) FILTER (WHERE epoch_us("timestamp") // 1000 - created_ms > 60000) AS late_events,
       max(epoch_us("timestamp") // 1000 - created_ms) AS max_delay_ms
FROM pos GROUP BY ALL
"""

FEED_LATE_BY_HOUR = _BOTH_DECODED + """,
pos AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", created_ms FROM ev),
h AS (SELECT topic, ((epoch_us("timestamp") // 1000) // 3600000) * 3600000 AS hour_ms, created_ms FROM pos),
marks AS (SELECT topic, hour_ms,
                 max(max(created_ms)) OVER (PARTITION BY topic ORDER BY hour_ms
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
          FROM h GROUP BY topic, hour_ms)
SELECT h.topic, make_timestamp(h.hour_ms * 1000) AS hour, count(*) AS events,
       count(*) FILTER (WHERE h.created_ms <= m.wm) AS late_events,
       make_timestamp(m.wm * 1000) AS watermark,
       max(m.wm - h.created_ms) FILTER (WHERE h.created_ms <= m.wm) AS max_behind_ms
FROM h JOIN marks m USING (topic, hour_ms) GROUP BY h.topic, h.hour_ms, m.wm
"""

FEED_STREAM_INGEST = "WITH " + DECODED_TRANSACTION_EVENTS_CTE + "," + DECODED_USER_EVENTS_CTE + """
SELECT topic, "partition", "offset", 'OK' AS status, event_id, transaction_id, account_id, user_id,
       NULL::VARCHAR AS email, NULL::VARCHAR AS ip_address, created_ms FROM tx_events
UNION ALL
SELECT topic, "partition", "offset", 'OK' AS status, event_id, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR,
       email, ip_address, created_ms FROM us_events
"""
