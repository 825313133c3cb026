"""Groups of users tied together by what they share, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillwatch.session import checkpoint_root


def signup_ips(user_events: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, token``: the IPs that signups with the user's exact email came from. No address is no IP."""
    sent = user_events.where("email is not null and ip_address != '' and lower(ip_address) != 'unknown'").select("email", "ip_address").distinct()
    named = users.select(F.col("id").alias("user_id"), F.col("email").alias("_email"))
    return sent.join(named, sent["email"] == named["_email"]).select("user_id", F.concat(F.lit("ip "), "ip_address").alias("token"))


def shared_accounts(posted: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, token``: the accounts that known users own or have used."""
    used = posted.where("user_id is not null and account_id is not null").select("user_id", "account_id").distinct()
    tied = accounts.select("user_id", F.col("id").alias("account_id")).unionByName(used)
    return tied.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select(
        "user_id", F.concat(F.lit("account "), "account_id").alias("token"))


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every node of the links (``a, b``): the smallest node that links lead to.

    In each round every node ties its larger neighbours to the smallest one it
    knows, then its smaller ones. Chains shrink to stars in about as many rounds
    as their length has binary digits, and no node's neighbours are ever
    gathered in one place: their smallest is found by an aggregate that
    combines before the shuffle. Rounds are checkpointed and end when the links
    stay the same.
    """
    checkpoint_root(links.sparkSession)

    def tie(pairs: DataFrame) -> DataFrame:
        """Every neighbour of a node, and the node itself, tied to the smallest of them."""
        least = pairs.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("m"))
        return pairs.join(least, "a")

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := mark(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = tie(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = tie(larger)
        links = smaller.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smaller.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())


def linked_users(memberships: DataFrame) -> DataFrame:
    """``user_id, group_id, users`` for every user who shares a token with another, directly or through others.

    A token ties its users to the smallest of them, not to each other, so one
    IP behind many users costs one link for each.
    """
    ties = memberships.distinct()
    first = ties.groupBy("token").agg(F.min("user_id").alias("b"))
    groups = connected_groups(ties.join(first, "token").select(F.col("user_id").alias("a"), "b"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("users"))
    return groups.join(sizes, "group").select(F.col("node").alias("user_id"), F.col("group").alias("group_id"), "users")
