"""Follower graph operators: edges, link similarity, community detection and ranking."""
