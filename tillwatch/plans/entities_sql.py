"""Expected-result SQL for the entity queries, for DuckDB over the tables as views."""

from tillwatch.plans.alerts_sql import DECODED_USER_EVENTS_CTE

DECODE_TRANSACTIONS = """
SELECT p.id, epoch_us(p.created_at) // 1000 AS created_ms, p.user_id, p.account_id, p.amount,
       CASE p.type WHEN 0 THEN 'CREDIT' WHEN 1 THEN 'DEBIT' END AS type, c.name AS origin_country
FROM posted_transactions p LEFT JOIN countries c ON c.ordinal = p.origin_country
"""

ATTACH_OWNERS = """
SELECT p.id, p.user_id, u.email, p.account_id, a.user_id AS account_owner_id, a.balance AS account_balance
FROM posted_transactions p LEFT JOIN app_users u ON u.id = p.user_id LEFT JOIN accounts a ON a.id = p.account_id
"""

ACCOUNT_OWNER_MISMATCH = """
SELECT p.id, p.user_id, p.account_id, a.user_id AS account_owner_id
FROM posted_transactions p JOIN accounts a ON a.id = p.account_id
WHERE p.user_id IS DISTINCT FROM a.user_id
"""

RESOLVE_USERS_BY_EMAIL = "WITH " + DECODED_USER_EVENTS_CTE + """
SELECT DISTINCT e.event_id, e.email, u.id AS user_id
FROM us_events e JOIN app_users u ON u.email = e.email WHERE e.email IS NOT NULL
"""

ACCOUNT_BALANCES = """
SELECT u.id AS user_id, a.id AS account_id, coalesce(a.balance, 0.0) AS balance, a.id IS NOT NULL AS has_account
FROM app_users u LEFT JOIN accounts a ON a.user_id = u.id
"""

ACCOUNT_TRANSACTIONS = """
SELECT p.account_id, p.id, p.created_at, p.user_id, p.amount, p.type FROM posted_transactions p
WHERE p.account_id IN (SELECT id FROM accounts WHERE balance < 0)
"""

DUPLICATE_USER_EMAILS = """
SELECT email, count(*) AS users, list_sort(list(id)) AS user_ids FROM app_users
WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
"""

USER_VIEWS = "SELECT id, email FROM app_users"

PURGE_ORPHAN_ACCOUNTS = """
SELECT id, created_at, updated_at, user_id, balance FROM accounts
WHERE user_id IN (SELECT id FROM app_users)
"""

LEDGER_RECONCILIATION = """
WITH t AS (SELECT account_id, count(*) AS n,
                  sum(CAST(CASE WHEN type = 0 THEN amount ELSE -amount END AS DECIMAL(38, 6))) AS total
           FROM posted_transactions WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT a.id AS account_id, a.balance, coalesce(t.n, 0) AS transactions,
       CAST(round(coalesce(t.total, 0), 2) AS DOUBLE) AS transaction_total,
       CAST(round(CAST(a.balance AS DECIMAL(38, 6)) - coalesce(t.total, 0), 2) AS DOUBLE) AS difference
FROM accounts a LEFT JOIN t ON t.account_id = a.id
"""

ACCOUNT_STATEMENT = """
SELECT account_id, id, created_at, type, amount,
       CAST(sum(CAST(CASE WHEN type = 0 THEN amount ELSE -amount END AS DECIMAL(38, 6)))
            OVER (PARTITION BY account_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
           AS running_total
FROM posted_transactions WHERE account_id IS NOT NULL
"""
