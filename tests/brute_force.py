"""Pure-Python reference implementations for verifying the distributed graph and topic operators."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

Pairs = Iterable[tuple[int, int]]


def generate_social_graph(seed: int, n_circles: int = 12) -> list[tuple[int, int]]:
    """Generate edges for dense clusters, a few bridges, and one hub that every user follows. Includes duplicates."""
    rng = random.Random(seed)
    clusters = [
        [rng.randint(-(2**62), 2**62) for _ in range(rng.randint(2, 12))]
        for _ in range(n_circles)
    ]
    users = [user for cluster in clusters for user in cluster]
    edges = [
        tuple(rng.sample(cluster, 2))
        for cluster in clusters
        for _ in range(3 * len(cluster))
    ]
    return (
        edges
        + [tuple(rng.sample(users, 2)) for _ in range(n_circles)]
        + [(user, 7) for user in users]
    )


def build_neighbourhoods(edges: Pairs) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for edge in edges:
        for user in edge:
            neighbours[user].update(edge)
    return neighbours


def scored_links(edges: Pairs) -> list[tuple[int, int, int, int, int]]:
    """Return ``(user_a, user_b, size_a, size_b, n_shared)`` for each undirected link."""
    neighbours = build_neighbourhoods(edges)
    return sorted(
        (
            a,
            b,
            len(neighbours[a]),
            len(neighbours[b]),
            len(neighbours[a] & neighbours[b]),
        )
        for a in neighbours
        for b in neighbours[a]
        if a < b
    )


def components(links: Pairs) -> list[tuple[int, int]]:
    neighbours = build_neighbourhoods(links)
    labels = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            user = frontier.pop()
            if user not in labels:
                labels[user] = start
                frontier.extend(neighbours[user])
    return sorted(labels.items())


def communities(edges: Pairs, threshold: str = "0.5") -> list[tuple[int, int]]:
    return components(
        (a, b)
        for a, b, size_a, size_b, n_shared in scored_links(edges)
        if Fraction(n_shared**2, size_a * size_b) >= Fraction(threshold) ** 2
    )


def pagerank(edges: Pairs, n_iterations: int, damping: float) -> dict[int, float]:
    adjacency = {
        user: {dst for src, dst in edges if src == user}
        for user in build_neighbourhoods(edges)
    }
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(n_iterations):
        previous = scores
        scores = dict.fromkeys(adjacency, (1 - damping) / len(adjacency))
        for user, targets in adjacency.items():
            for target in targets or adjacency:
                scores[target] += damping * previous[user] / len(targets or adjacency)
    return scores


def similar_audiences(
    edges: Pairs, min_jaccard: str, min_shared: int
) -> list[tuple[int, int, int]]:
    audiences = defaultdict(set)
    for follower, author in edges:
        audiences[author].add(follower)
    return [
        (a, b, n_shared)
        for a, b in combinations(sorted(audiences), 2)
        if (n_shared := len(audiences[a] & audiences[b])) >= min_shared
        and Fraction(n_shared, len(audiences[a] | audiences[b]))
        >= Fraction(min_jaccard)
    ]


def digamma(x: float) -> float:
    step = 1e-5 * x
    return (math.lgamma(x + step) - math.lgamma(x - step)) / (2 * step)


def infer_topic_mixture(
    counts: dict[int, int], weights: list[list[float]]
) -> list[float]:
    """Infer a document's topic proportions from its term counts and a model's term-topic weights."""
    topics = range(len(weights[0]))
    totals = [sum(row[topic] for row in weights) for topic in topics]
    log_p = {
        term: [
            digamma(weights[term][topic]) - digamma(totals[topic]) for topic in topics
        ]
        for term in counts
    }
    gamma = [1.0 for _ in topics]
    for _ in range(300):
        previous, gamma = gamma, [1 / len(topics) for _ in topics]
        for term, count in counts.items():
            phi = [
                math.exp(log_p[term][topic] + digamma(previous[topic]))
                for topic in topics
            ]
            gamma = [
                gamma_k + count * phi_k / sum(phi)
                for gamma_k, phi_k in zip(gamma, phi, strict=True)
            ]
    return [gamma_k / sum(gamma) for gamma_k in gamma]
