"""Every named query with a fixed result equals its SQL: on the sample data, on odd rows and on no rows."""

import pytest

from crowdtopics.plans import (
    communities,
    communities_sql,
    graph,
    graph_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    stores,
    stores_sql,
    text,
    text_sql,
)
from tests.helpers import assert_matches_sql, on_every_dataset

EXPECTED_SQL = {
    ingest.ingest_until_limit: ingest_sql.POSTS_UNTIL_LIMIT,
    ingest.ingest_archive_stream: ingest_sql.ARCHIVED_POSTS,
    ingest.ingest_restart_after_stop: ingest_sql.COPIES_PER_DELIVERY,
    ingest.ingest_json_feed: ingest_sql.FEED_POSTS,
    ingest.feed_quarantine: ingest_sql.REJECTED_LINES,
    ingest.ingest_backfill_by_day: ingest_sql.POSTS_BY_DAY,
    ingest.ingest_filter_funnel: ingest_sql.FILTER_FUNNEL,
    ingest.ingest_batch_progress: ingest_sql.BATCH_PROGRESS,
    ingest.latest_status_per_user: ingest_sql.LATEST_STATUSES,
    stores.store_audit: stores_sql.STORE_AUDIT,
    stores.stored_posts_to_typed_table: stores_sql.TYPED_POSTS,
    stores.cleaned_posts: stores_sql.CLEANED_POSTS,
    stores.current_follower_pages: stores_sql.CURRENT_PAGES,
    stores.pending_follower_requests: stores_sql.PENDING_REQUESTS,
    stores.enrich_posts_with_followers: stores_sql.ENRICHED_POSTS,
    stores.follower_changes: stores_sql.FOLLOWER_CHANGES,
    stores.post_store_users: stores_sql.USERS_IN_POSTS,
    stores.profile_lookup_queue: stores_sql.LOOKUP_QUEUE,
    stores.profile_lookup_outcomes: stores_sql.LOOKUP_OUTCOMES,
    stores.collect_user_profiles: stores_sql.COLLECTED_PROFILES,
    stores.refresh_profiles: stores_sql.REFRESHED_PROFILES,
    stores.purge_protected_users: stores_sql.ROWS_AFTER_PURGE,
    graph.follower_edges: graph_sql.FOLLOWER_EDGES,
    graph.graph_stats: graph_sql.GRAPH_STATS,
    graph.user_degrees: graph_sql.USER_DEGREES,
    graph.closed_neighbourhoods: graph_sql.CLOSED_NEIGHBOURHOODS,
    graph.structural_similarity: graph_sql.LINK_SIMILARITIES,
    graph.strong_links: graph_sql.STRONG_LINKS,
    graph.user_clustering_coefficients: graph_sql.CLUSTERING_COEFFICIENTS,
    graph.connected_components: graph_sql.CONNECTED_COMPONENTS,
    graph.influence_rank: graph_sql.PAGERANK,
    graph.approx_similar_audiences: graph_sql.SIMILAR_AUDIENCES,
    communities.structural_communities: communities_sql.COMMUNITY_LABELS,
    communities.community_members: communities_sql.MEMBER_LISTS,
    communities.core_communities: communities_sql.CORE_COMMUNITIES,
    communities.label_propagation_communities: communities_sql.PROPAGATED_LABELS,
    communities.similarity_threshold_sweep: communities_sql.THRESHOLD_SWEEP,
    communities.community_quality: communities_sql.COMMUNITY_QUALITY,
    communities.hubs_and_outliers: communities_sql.HUBS_AND_OUTLIERS,
    communities.community_links: communities_sql.COMMUNITY_LINKS,
    communities.community_leaders: communities_sql.COMMUNITY_LEADERS,
    communities.community_corpus: communities_sql.COMMUNITY_CORPUS,
    communities.community_top_hashtags: communities_sql.TOP_HASHTAGS,
    communities.community_profile_coverage: communities_sql.PROFILE_COVERAGE,
    communities.mention_communities: communities_sql.MENTION_COMMUNITIES,
    communities.community_changes_after_enrichment: communities_sql.MOVES_AFTER_ENRICHMENT,
    communities.community_history: communities_sql.COMMUNITY_HISTORY,
    text.stop_lists: text_sql.STOP_LISTS,
    text.strip_leading_block: text_sql.MESSAGE_BODIES,
    text.status_terms: text_sql.STATUS_TERMS,
    text.term_statistics: text_sql.TERM_STATISTICS,
    text.global_vocabulary: text_sql.GLOBAL_VOCABULARY,
    text.document_term_counts: text_sql.DOCUMENT_TERM_COUNTS,
    text.community_vocabularies: text_sql.COMMUNITY_VOCABULARIES,
    text.community_distinctive_terms: text_sql.DISTINCTIVE_TERMS,
    text.hashtag_cooccurrence: text_sql.HASHTAG_PAIRS,
    text.hashtag_spread: text_sql.HASHTAG_CHAINS,
    live.enrich_during_ingest: live_sql.INGESTED_AND_ENRICHED,
    live.stream_dedup_posts: live_sql.FIRST_DELIVERIES,
    live.stream_attach_followers: live_sql.POSTS_WITH_FOLLOWERS,
    live.stream_profile_upsert: live_sql.LIVE_PROFILES,
    live.stream_lookup_queue: live_sql.QUEUED_AUTHORS,
    live.stream_hashtag_trends: live_sql.HASHTAG_TRENDS,
    live.stream_community_activity: live_sql.COMMUNITY_ACTIVITY,
    live.stream_follower_edges: live_sql.CURRENT_EDGES,
    live.stream_community_upkeep: live_sql.CURRENT_COMMUNITIES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
@on_every_dataset
def test_query_matches_sql(spark, any_dir, query):
    assert_matches_sql(query(spark, any_dir), EXPECTED_SQL[query], any_dir)
