"""Brute-force reference implementations of the distributed algorithms."""

from collections import Counter


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (char_a != char_b),
                )
            )
    return row[-1]


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def page_rank(edges, iterations):
    """Compute PageRank scores from an undirected edge list. Duplicate edges add weight."""
    degrees = Counter(node for edge in edges for node in edge)
    scores = dict.fromkeys(degrees, 1.0)
    for _ in range(iterations):
        contributions = dict.fromkeys(degrees, 0.0)
        for a, b in edges:
            contributions[a] += scores[b] / degrees[b]
            contributions[b] += scores[a] / degrees[a]
        scores = {
            node: 0.15 + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores
