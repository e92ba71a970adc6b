"""Brute-force reference implementations used to validate the distributed algorithms."""

from collections import defaultdict
from itertools import product

import numpy as np


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def group_rows(rows, n_key_columns: int = 1) -> dict[tuple, list[tuple]]:
    """Group rows by their first ``n_key_columns`` columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[:n_key_columns])].append(tuple(row[n_key_columns:]))
    return groups


def hop_distances(edges: list[tuple], source) -> dict:
    """Return each reachable member's hop count from the source, by BFS over (member, item) edges."""
    distances, frontier = {}, {source}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        items = {item for member, item in edges if member in frontier}
        frontier = {
            member for member, item in edges if item in items
        } - distances.keys()
    return distances


def pagerank(edges: list[tuple]) -> list[tuple]:
    """Return (member, followers, rank) for (member, item, leads) edges by solving the linear system."""
    members = sorted({member for member, _, _ in edges})
    n_members = len(members)
    weights = np.zeros((n_members, n_members))
    for (src, src_item, src_leads), (dst, dst_item, dst_leads) in product(edges, edges):
        if src_item == dst_item and dst_leads and not src_leads:
            weights[members.index(src), members.index(dst)] += 1
    transitions = np.array(
        [
            row / row.sum() if row.any() else np.full(n_members, 1 / n_members)
            for row in weights
        ]
    )
    ranks = np.linalg.solve(
        np.eye(n_members) - 0.85 * transitions.T, np.full(n_members, 0.15 / n_members)
    )
    return list(zip(members, (weights > 0).sum(axis=0).tolist(), ranks.tolist()))


def relative_fit(entries: list[tuple], coordinates: dict) -> float:
    """Return the coordinates' fit to (member, item, value) entries as a fraction of the optimum."""
    members = list(coordinates)
    items = list({item for _, item, _ in entries})
    matrix = np.zeros((len(items), len(members)))
    for member, item, value in entries:
        matrix[items.index(item), members.index(member)] = value
    optimal_fit = np.linalg.norm(matrix, 2) ** 2 * len(members)
    return np.sum((matrix @ list(coordinates.values())) ** 2) / optimal_fit


def area_under_roc(predictions) -> float:
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    positive_scores = np.array([bill.probability for bill in predictions if bill.label])
    negative_scores = np.array(
        [bill.probability for bill in predictions if not bill.label]
    )
    return float(np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2)
