"""Expected-result SQL for the ledger queries: a recursive CTE walks each user's requests in order."""

_VALID = "coalesce(o.type IN ('DEBIT', 'CREDIT') AND o.amount IS NOT NULL AND NOT isnan(o.amount), false)"


def _status(b: str) -> str:
    return (f"CASE WHEN NOT {_VALID} THEN 'INVALID' WHEN o.type = 'CREDIT' THEN 'ACCEPTED' "
            f"WHEN {b} < o.amount THEN 'INSUFFICIENT_BALANCE' ELSE 'ACCEPTED' END")


def _balance(b: str) -> str:
    return (f"CASE WHEN NOT {_VALID} THEN {b} WHEN o.type = 'CREDIT' THEN {b} + o.amount "
            f"WHEN {b} < o.amount THEN {b} ELSE {b} - o.amount END")


LEDGER_CTE = f"""
r AS (SELECT DISTINCT ON (id) * FROM transaction_requests),
k AS (SELECT r.*, coalesce(a.balance, 0.0) AS opening, u.id IS NOT NULL AS known
      FROM r LEFT JOIN app_users u ON u.id = r.user_id LEFT JOIN accounts a ON a.user_id = r.user_id),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq, id) AS rn
      FROM k WHERE known AND user_id IS NOT NULL),
walk AS (
  SELECT o.id, o.user_id, o.rn, {_status('o.opening')} AS status, {_balance('o.opening')} AS bal
  FROM o WHERE o.rn = 1
  UNION ALL
  SELECT o.id, o.user_id, o.rn, {_status('w.bal')}, {_balance('w.bal')}
  FROM walk w JOIN o ON o.user_id = w.user_id AND o.rn = w.rn + 1),
ledger AS (
  SELECT k.id, k.user_id, k.ts, k.seq, k.type, k.amount,
         CASE WHEN k.known AND k.user_id IS NOT NULL THEN w.status ELSE 'INVALID' END AS status,
         w.bal AS balance_after
  FROM k LEFT JOIN walk w ON w.id = k.id)
"""

APPLY_LEDGER = "WITH RECURSIVE " + LEDGER_CTE + "SELECT * FROM ledger"

LEDGER_FINAL_BALANCES = "WITH RECURSIVE " + LEDGER_CTE + """
SELECT l.user_id, coalesce(a.balance, 0.0) AS opening_balance,
       arg_max(l.balance_after, (l.ts, l.seq, l.id)) AS final_balance,
       count(*) FILTER (WHERE status = 'ACCEPTED') AS accepted,
       count(*) FILTER (WHERE status = 'INSUFFICIENT_BALANCE') AS insufficient,
       count(*) FILTER (WHERE status = 'INVALID') AS invalid
FROM ledger l LEFT JOIN accounts a ON a.user_id = l.user_id
WHERE l.balance_after IS NOT NULL GROUP BY l.user_id, a.balance
"""

TRANSACTION_RECEIPTS = "WITH RECURSIVE " + LEDGER_CTE + """
SELECT id, type, amount, balance_after AS balance FROM ledger WHERE status = 'ACCEPTED'
"""

OVERDRAFT_REJECTIONS_BY_USER = "WITH RECURSIVE " + LEDGER_CTE + """
SELECT user_id, count(*) AS rejections, sum(amount) AS rejected_amount, min(ts) AS first_ts, max(ts) AS last_ts
FROM ledger WHERE status = 'INSUFFICIENT_BALANCE' GROUP BY user_id
"""

REQUEST_VALIDATION_REPORT = """
WITH r AS (SELECT DISTINCT ON (id) * FROM transaction_requests)
SELECT CASE WHEN r.user_id IS NULL THEN 'NULL_USER'
            WHEN u.id IS NULL THEN 'UNKNOWN_USER'
            WHEN NOT coalesce(r.type IN ('DEBIT', 'CREDIT'), false) THEN 'BAD_TYPE'
            WHEN r.amount IS NULL OR isnan(r.amount) THEN 'BAD_AMOUNT'
            ELSE 'OK' END AS "check", count(*) AS requests
FROM r LEFT JOIN app_users u ON u.id = r.user_id GROUP BY 1
"""
