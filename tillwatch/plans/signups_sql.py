"""Expected-result SQL for the signup queries, for DuckDB over the tables as views."""

from tillwatch.config import CLIENT_IP_HEADERS


def _header(name: str) -> str:
    return f"list_filter(map_entries(headers), lambda e: lower(e.key) = '{name.lower()}')[1].value"


def _candidate(name: str) -> str:
    v = _header(name)
    return (f"CASE WHEN {v} IS NOT NULL AND {v} <> '' AND lower({v}) <> 'unknown' "
            f"THEN regexp_replace(split_part({v}, ',', 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END")


CLIENT_IP_EXPR = "coalesce(" + ", ".join(_candidate(h) for h in CLIENT_IP_HEADERS) + ", remote_addr)"

REQUESTS_CTE = f"""
req AS (SELECT DISTINCT ON (id) id, seq, ts, email, has_password, {CLIENT_IP_EXPR} AS ip FROM signup_requests),
decided AS (
  SELECT r.*,
    CASE WHEN r.email IS NULL OR NOT coalesce(r.has_password, false) THEN 'INVALID'
         WHEN EXISTS (SELECT 1 FROM app_users u WHERE u.email = r.email) THEN 'EXISTS'
         WHEN row_number() OVER (PARTITION BY r.email, (r.email IS NULL OR NOT coalesce(r.has_password, false)),
                                 EXISTS (SELECT 1 FROM app_users u WHERE u.email = r.email)
                                 ORDER BY r.ts, r.seq, r.id) = 1 THEN 'ADMITTED'
         ELSE 'DUPLICATE' END AS status
  FROM req r)
"""

RESOLVE_CLIENT_IPS = "WITH " + REQUESTS_CTE + "SELECT id, ip FROM req"

ADMIT_SIGNUPS = "WITH " + REQUESTS_CTE + "SELECT id, email, status FROM decided"

SIGNUP_IP_SUMMARY = "WITH " + REQUESTS_CTE + """
SELECT ip, count(*) AS attempts, count(DISTINCT email) AS distinct_emails,
       count(*) FILTER (WHERE status = 'ADMITTED') AS admitted, min(ts) AS first_ts, max(ts) AS last_ts
FROM decided GROUP BY ip
"""

SIGNUP_ALERTS_FROM_REQUESTS = "WITH " + REQUESTS_CTE + """,
s AS (SELECT ip AS key, epoch_us(ts) // 1000 AS t_ms, email FROM decided WHERE status = 'ADMITTED'),
a AS (SELECT DISTINCT key, t_ms AS e FROM s)
SELECT a.key, 'SUSPICIOUS_SIGNUP' AS reason, NULL::VARCHAR AS user_id,
       make_timestamp((a.e - 86400000) * 1000) AS window_start, make_timestamp(a.e * 1000) AS window_end,
       []::VARCHAR[] AS related_transactions, list_sort(list_distinct(list(s.email))) AS related_emails,
       []::VARCHAR[] AS related_locations
FROM a JOIN s ON s.key = a.key AND s.t_ms BETWEEN a.e - 86400000 AND a.e
GROUP BY a.key, a.e HAVING count(DISTINCT s.email) >= 3
"""
