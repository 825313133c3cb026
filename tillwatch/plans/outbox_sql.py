"""Expected-result SQL for the outbox queries, for DuckDB over the tables as views."""

from tillwatch.plans.alerts_sql import DECODED_TRANSACTION_EVENTS_CTE, DECODED_USER_EVENTS_CTE

PENDING_OUTBOX = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS rank, id, created_at, topic, key,
         payload
  FROM outbox_events WHERE NOT published) WHERE rank <= 500
"""

PENDING_OUTBOX_ALL = """
SELECT row_number() OVER (ORDER BY created_at, id) AS rank, id, created_at, topic, key, payload
FROM outbox_events WHERE NOT published
"""

OUTBOX_BACKLOG = """
SELECT topic, count(*) AS rows, count(*) FILTER (WHERE NOT published) AS pending,
       min(created_at) FILTER (WHERE NOT published) AS oldest_pending,
       max(created_at) FILTER (WHERE NOT published) AS newest_pending
FROM outbox_events GROUP BY topic
"""

OUTBOX_FEED_RECONCILIATION = "WITH " + DECODED_TRANSACTION_EVENTS_CTE + "," + DECODED_USER_EVENTS_CTE + """
SELECT o.id, o.topic, o.created_at FROM outbox_events o
WHERE o.published AND (
  (o.topic = 'transaction-events' AND NOT EXISTS (SELECT 1 FROM tx_events e WHERE e.event_id = o.id))
  OR (o.topic = 'user-events' AND NOT EXISTS (SELECT 1 FROM us_events e WHERE e.event_id = o.id)))
"""

OUTBOX_RELAY_JOB = """
SELECT id, created_at, topic, key, payload AS value FROM outbox_events WHERE NOT published
"""
