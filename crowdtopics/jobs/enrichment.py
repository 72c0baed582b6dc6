"""Jobs that audit and update the post store and the profile store.

Each job commits its changes to a store atomically at the end, so an interrupted run leaves that store
unchanged and reruns are safe. ``initial`` is the path of a table used to initialize a new store.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.functions.ids import generate_ids_after
from crowdtopics.operators import audit
from crowdtopics.operators.erasure import erase_from_posts, get_protected_users
from crowdtopics.operators.followers import attach_followers, get_latest_follower_lists
from crowdtopics.operators.posts import clean_posts, passes_cleaning_rules
from crowdtopics.operators.profiles import (
    LOOKUP_OUTCOMES,
    MERGE_OUTCOMES,
    classify_lookup_outcomes,
    merge_lookups,
)
from crowdtopics.operators.skew import lookup
from crowdtopics.sources import schemas
from crowdtopics.sources.readers import read_table
from crowdtopics.sources.scratch import measure, scratch_scope, stage_with_count
from crowdtopics.sources.stores import initialize_store, last_id, read_store_or_initial
from crowdtopics.sources.tables import Table

_log = logging.getLogger(__name__)


def audit_stores(spark: SparkSession, posts: str, profiles: str) -> DataFrame:
    """Return one row per data quality check on the two stores. Raises ``SchemaError`` on a schema mismatch."""
    post_checks = audit.audit_posts(read_table(spark, posts, schemas.STORED_POSTS))
    return post_checks.unionByName(
        audit.audit_profiles(read_table(spark, profiles, schemas.PROFILES))
    )


def enrich_posts(
    spark: SparkSession, store: str, follower_lists: str, initial: str | None = None
) -> dict[str, int]:
    """Clean the post store and fill in missing follower lists.

    Posts appended by a concurrent ingest are preserved for the next run. The write is skipped if nothing would
    change. Returns counts of posts ``deleted``, ``filled`` and still ``pending``, and the ``total`` remaining.
    """
    table = Table(spark, store, schemas.STORED_POSTS)
    posts = read_store_or_initial(table, schemas.STORED_POSTS, initial)
    follower_responses = read_table(spark, follower_lists, schemas.FOLLOWER_LISTS)
    is_pending = F.col("followers").isNull()
    n_posts = (
        sum(part.n_rows for part in table.current_parts())
        if table.parts
        else posts.count()
    )
    counts = {"deleted": 0, "filled": 0, "pending": 0, "total": n_posts}

    def can_fill_pending() -> bool:
        fetched_users = (
            follower_responses.where(~is_pending).select("userid").distinct()
        )
        return (
            not posts.where(is_pending)
            .select("userid")
            .distinct()
            .join(fetched_users, "userid")
            .isEmpty()
        )

    # A single invalid post triggers a rewrite, which also collects the counts. Use first() because
    # isEmpty() would open every file.
    must_rewrite = (
        not table.parts
        or posts.where(~passes_cleaning_rules()).select("doc_id").first() is not None
    )
    if not must_rewrite:
        counts["pending"] = posts.where(is_pending).count()
    if must_rewrite or (counts["pending"] and can_fill_pending()):
        enriched, observation = measure(
            attach_followers(
                clean_posts(posts), get_latest_follower_lists(follower_responses)
            ),
            filled=F.count_if("filled"),
            pending=F.count_if(is_pending),
        )
        n_remaining = table.replace(enriched).n_rows
        counts |= {
            "deleted": n_posts - n_remaining,
            **observation.get,
            "total": n_remaining,
        }
    _log.info("enriched %s: %s", store, counts)
    return counts


def collect_profiles(
    spark: SparkSession,
    posts: str,
    store: str,
    user_lookups: str,
    initial: str | None = None,
) -> dict[str, int]:
    """Append missing profiles for authors and followers who are eligible based on their latest lookup.

    Returns the number of ``candidates`` and the user count for each of ``LOOKUP_OUTCOMES``.
    """
    stored_posts = read_table(spark, posts, schemas.STORED_POSTS)
    lookups = read_table(spark, user_lookups, schemas.USER_LOOKUPS)
    table = initialize_store(Table(spark, store, schemas.PROFILES), initial)
    outcomes, observation = measure(
        classify_lookup_outcomes(stored_posts, lookups, table.read()),
        **_count_outcomes(LOOKUP_OUTCOMES),
    )
    new_profiles = outcomes.where(F.col("outcome") == "stored")
    table.append(
        new_profiles.withColumn(
            "profile_id", generate_ids_after(last_id(table, "profile_id"))
        )
    )
    counts = observation.get
    counts = {"candidates": sum(counts.values()) - counts["known"], **counts}
    _log.info("extended %s: %s", store, counts)
    return counts


def refresh_profiles(
    spark: SparkSession, store: str, user_lookups: str, initial: str | None = None
) -> dict[str, int]:
    """Merge lookups into the profile store, keeping one current row per user with its merge ``outcome``.

    Returns the user count for each of ``MERGE_OUTCOMES``.
    """
    table = Table(spark, store)
    profiles = read_store_or_initial(table, schemas.PROFILES, initial)
    lookups = read_table(spark, user_lookups, schemas.USER_LOOKUPS)
    new_id = generate_ids_after(profiles.agg(F.max("profile_id")).first()[0] or 0)
    merged, observation = measure(
        merge_lookups(profiles, lookups), **_count_outcomes(MERGE_OUTCOMES)
    )
    remaining_profiles = merged.where(F.col("outcome") != "deleted")
    table.replace(
        remaining_profiles.withColumn("profile_id", F.coalesce("profile_id", new_id))
    )
    _log.info("refreshed %s: %s", store, observation.get)
    return observation.get


def purge_protected(
    spark: SparkSession, posts: str, profiles: str, user_lookups: str
) -> dict[str, int]:
    """Purge now-protected users from both stores and remove their ids from other users' lists.

    Their data remains in superseded store versions until those folders are cleared. Returns counts of
    ``protected`` users, ``edited`` posts, and remaining ``posts`` and ``profiles``.
    """
    post_store = Table(spark, posts, schemas.STORED_POSTS)
    profile_store = Table(spark, profiles, schemas.PROFILES)
    stored_posts, stored_profiles = (
        read_store_or_initial(table, table.schema)
        for table in (post_store, profile_store)
    )
    with scratch_scope(spark):
        lookups = read_table(spark, user_lookups, schemas.USER_LOOKUPS)
        protected_users, n_protected = stage_with_count(
            get_protected_users(lookups), "protected-users"
        )
        remaining, observation = measure(
            erase_from_posts(stored_posts, protected_users), edited=F.count_if("edited")
        )
        n_posts = post_store.replace(remaining).n_rows
        n_profiles = profile_store.replace(
            lookup(stored_profiles, protected_users, ["userid"], "left_anti")
        ).n_rows
    counts = {
        "protected": n_protected,
        **observation.get,
        "posts": n_posts,
        "profiles": n_profiles,
    }
    _log.info("purged %s and %s: %s", posts, profiles, counts)
    return counts


def _count_outcomes(outcomes: tuple[str, ...]) -> dict[str, Column]:
    return {outcome: F.count_if(F.col("outcome") == outcome) for outcome in outcomes}
