"""Expected-result SQL (DuckDB) for the streaming queries that read each feed in one micro-batch."""

from tillwatch.plans.alerts_sql import FEED_ALERTS

# In one micro-batch each windowed alert is emitted once, as revision 1; high-value alerts carry 0.
STREAM_ALERT_REVISIONS = f"""
SELECT a.*, CASE WHEN a.reason = 'HIGH_TRANSACTION_VALUE' THEN 0 ELSE 1 END::BIGINT AS revision
FROM ({FEED_ALERTS}) a
"""
