"""Expected-result SQL for the alert reports, for DuckDB over the tables as views."""

from tillwatch.plans import alerts_sql as a

_FEED_ALERTS_CTE = ("WITH " + a.FEED_DEBITS_CTE + "," + a.SIGNUPS_CTE + ", alerts AS (" + a.high_value()
                    + " UNION ALL " + a.velocity() + " UNION ALL " + a.geo() + " UNION ALL " + a.signup()
                    + ")\n")

FRAUD_ALERT_BATCH = a.FEED_ALERTS

ALERT_COUNTS_BY_REASON = _FEED_ALERTS_CTE + """
SELECT r.reason, count(al.reason) AS alerts, count(DISTINCT al.key) AS distinct_keys
FROM (VALUES ('HIGH_TRANSACTION_VALUE'), ('HIGH_TRANSACTION_VELOCITY'), ('IMPOSSIBLE_GEOGRAPHIC_VELOCITY'),
             ('SUSPICIOUS_SIGNUP')) r(reason)
LEFT JOIN alerts al ON al.reason = r.reason GROUP BY r.reason
"""

ALERT_DAILY_SUMMARY = _FEED_ALERTS_CTE + """
SELECT CAST(window_end AS DATE) AS day, reason, count(*) AS alerts, count(DISTINCT key) AS distinct_keys
FROM alerts GROUP BY ALL
"""

TOP_ALERTED_USERS = _FEED_ALERTS_CTE + """,
u AS (SELECT user_id, count(*) AS alerts, list_sort(list_distinct(list(reason))) AS reasons
      FROM alerts WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT user_id, count(DISTINCT tid) AS alerted_transactions
      FROM (SELECT user_id, unnest(related_transactions) AS tid FROM alerts WHERE user_id IS NOT NULL)
      GROUP BY user_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY coalesce(t.alerted_transactions, 0) DESC, u.alerts DESC,
                                          u.user_id) AS INTEGER) AS rank,
                  u.user_id, coalesce(t.alerted_transactions, 0) AS alerted_transactions, u.alerts, u.reasons
           FROM u LEFT JOIN t USING (user_id))
SELECT * FROM ranked WHERE rank <= 100
"""

ALERT_EVIDENCE = _FEED_ALERTS_CTE + """,
cited AS (SELECT reason, key, window_end, unnest(related_transactions) AS transaction_id
          FROM alerts WHERE len(related_transactions) > 0)
SELECT c.reason, c.key, c.window_end, c.transaction_id, s.amount, s.origin_country
FROM cited c LEFT JOIN stored s ON s.id = c.transaction_id
"""

ALERT_WIRE_RECORDS = _FEED_ALERTS_CTE + """
SELECT key AS record_key,
       to_json({'userId': user_id, 'reason': reason, 'relatedTransactions': related_transactions,
                'relatedEmails': related_emails, 'relatedLocations': related_locations}) AS value
FROM alerts
"""

USER_RISK_PROFILE = ("WITH " + a.STORED_DEBITS_CTE + "," + a.SIGNUPS_CTE + ", alerts AS (" + a.high_value()
                     + " UNION ALL " + a.velocity() + " UNION ALL " + a.geo() + " UNION ALL "
                     + a.signup() + ")\n" + """,
p AS (SELECT p.user_id, count(*) AS debits, sum(p.amount) AS debit_amount,
             count(DISTINCT c.name) AS countries, min(p.created_at) AS first_debit, max(p.created_at) AS last_debit
      FROM posted_transactions p LEFT JOIN countries c ON c.ordinal = p.origin_country
      WHERE p.type = 1 AND p.user_id IS NOT NULL GROUP BY p.user_id),
r AS (SELECT user_id, count(*) FILTER (WHERE reason = 'HIGH_TRANSACTION_VALUE') AS high_value,
             count(*) FILTER (WHERE reason = 'HIGH_TRANSACTION_VELOCITY') AS velocity,
             count(*) FILTER (WHERE reason = 'IMPOSSIBLE_GEOGRAPHIC_VELOCITY') AS geo
      FROM alerts WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT p.*, coalesce(r.high_value, 0) AS high_value, coalesce(r.velocity, 0) AS velocity,
       coalesce(r.geo, 0) AS geo
FROM p LEFT JOIN r USING (user_id)
""")
