"""Brute-force reference implementations in plain Python, sharing no code with the operators. Rows are (id, value)."""

import math
import re
from collections import Counter
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}


def jaccard(a: set, b: set) -> float:
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size)


def consecutive_spans(positions: set[int]) -> list[tuple[int, int]]:
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(enumerate(sorted(positions)), lambda x: x[1] - x[0])
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def doc_sort_key(doc_id: int | None) -> float:
    return -math.inf if doc_id is None else doc_id


def without_repeated_bytes(rows, length: int):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        starts = {
            i for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1
        }
        removed = {
            pos
            for start, end in consecutive_spans(starts)
            for pos in range(start, end + length - 1)
        }
        yield doc_id, len(text), consecutive_spans(removed), bytes(
            byte for i, byte in enumerate(text) if i not in removed
        )


def without_repeated_words(rows, length: int):
    def build_ngrams(doc_id, words):
        return [
            (tuple(words[i : i + length]), (doc_sort_key(doc_id), i))
            for i in range(len(words) - length + 1)
        ]

    first_seen = {}
    for doc_id, text in rows:
        for ngram, pos in build_ngrams(doc_id, split_words(text)):
            first_seen[ngram] = min(first_seen.get(ngram, pos), pos)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            pos[1]
            for ngram, pos in build_ngrams(doc_id, words)
            if first_seen[ngram] < pos
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        yield doc_id, len(words), consecutive_spans(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def is_within_edit_distance(a: str, b: str, limit: int) -> bool:
    """Check the distance by recursively trying each edit at the first mismatch, which is fast for a small limit."""
    if a == b or limit == 0 or abs(len(a) - len(b)) > limit:
        return a == b
    pos = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return any(
        is_within_edit_distance(a[pos + i :], b[pos + j :], limit - 1)
        for i, j in ((1, 0), (0, 1), (1, 1))
    )


def without_repeated_lines(rows, max_edits: int = 2, min_chars: int = 30):
    lines_by_length = {}
    for doc_id, text in rows:
        for i, line in enumerate((text or "").split("\n")):
            lines_by_length.setdefault(len(line), []).append(
                ((doc_sort_key(doc_id), i), line)
            )

    def is_duplicate(line, pos):
        candidates = (
            other
            for d in range(-max_edits, max_edits + 1)
            for other in lines_by_length.get(len(line) + d, [])
        )
        return any(
            other_pos < pos
            and is_within_edit_distance(
                line, other, max_edits if min(len(line), len(other)) >= min_chars else 0
            )
            for other_pos, other in candidates
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for i, line in enumerate(lines)
            if not split_words(line)
            or not is_duplicate(line, (doc_sort_key(doc_id), i))
        ]
        yield doc_id, sum(bool(split_words(line)) for line in lines), len(lines) - len(
            retained
        ), "\n".join(retained)


def connected_components(ids: list, edges):
    """Yield each row's ID, its degree and the smallest non-null ID in its connected component."""
    degrees = Counter()
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        degrees.update((a, b))
        if components[a] is not components[b]:
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    for node, component in enumerate(components):
        yield ids[node], degrees[node], min(
            (ids[member] for member in component if ids[member] is not None),
            default=None,
        )


def jaccard_clusters(rows, threshold: float = 0.8, n: int = 5):
    shingles = [build_shingles(text, n) for _, text in rows]
    edges = (
        pair
        for pair in combinations(range(len(rows)), 2)
        if jaccard(*(shingles[i] for i in pair)) >= threshold
    )
    return connected_components([doc_id for doc_id, _ in rows], edges)


def cosine_clusters(rows, threshold: float = 0.95):
    def normalize(vector):
        if (
            vector
            and any(vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ):
            return [x / math.hypot(*vector) for x in vector]

    unit_vectors = [
        (node, normalized)
        for node, (_, vector) in enumerate(rows)
        if (normalized := normalize(vector))
    ]
    candidate_pairs = (
        pair
        for pair in combinations(unit_vectors, 2)
        if len(pair[0][1]) == len(pair[1][1])
    )
    edges = (
        (i, j) for (i, a), (j, b) in candidate_pairs if math.sumprod(a, b) >= threshold
    )
    return connected_components([vec_id for vec_id, _ in rows], edges)


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def redistribute_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    targets = {}
    while remaining := {
        source: weight
        for source, weight in weights.items()
        if source not in targets and weight
    }:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            remaining.values()
        )
        capped = {
            s: max_repeats * sizes[s]
            for s, weight in remaining.items()
            if scale * weight > max_repeats * sizes[s]
        }
        targets |= capped or {
            source: scale * weight for source, weight in remaining.items()
        }
    return {source: targets.get(source, 0) for source in sizes}
