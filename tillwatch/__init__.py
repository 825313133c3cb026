"""tillwatch: fraud analytics for payment and signup data on Spark.

The package turns landed event feeds and stored entity tables into fraud
alerts and the data jobs around them (client-IP attribution, signup
admission, account provisioning, ledger replay and outbox relay).

Layout:

* ``sources``   – fixed-schema readers of stored tables and landed feeds, and writers.
* ``functions`` – column expressions shared by several jobs (JSON envelopes, IPs, ids).
* ``operators`` – DataFrame -> DataFrame building blocks (decoding, joins, windows, rules).
* ``plans``     – whole batch jobs that read tables, run operators and write results.
* ``streaming`` – Structured Streaming versions of the rules, ingest, provisioning and relay.
"""

from tillwatch.config import RuleConfig

__all__ = ["RuleConfig"]
