"""Brute-force reference implementations of the corpus operators."""

import math
import re
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def whitespace_tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def alphanumeric_tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def links_and_components(ids, is_linked):
    """Return each node's degree and the smallest ID in its connected component."""
    neighbours = {node_id: [] for node_id in ids}
    roots = {}
    for a, b in combinations(ids, 2):
        if is_linked(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node_id: (len(neighbours[node_id]), roots[node_id]) for node_id in ids}


def jaccard_clusters(texts, percent=80, length=5):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = whitespace_tokens(text)
        shingles[doc_id] = {
            tuple(tokens[start : start + length])
            for start in range(max(len(tokens) - length + 1, bool(tokens)))
        }

    def is_similar(a, b):
        overlap = len(shingles[a] & shingles[b])
        return overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    return {
        doc_id: (len(shingles[doc_id]), root, degree)
        for doc_id, (degree, root) in links_and_components(shingles, is_similar).items()
    }


def windows(text, length):
    tokens = alphanumeric_tokens(text)
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, bool(tokens)))
    }


def contamination(texts, benchmark_items, length=10):
    item_ids_by_ngram, result = {}, {}
    for item_id, text in benchmark_items:
        for ngram in windows(text, length):
            item_ids_by_ngram.setdefault(ngram, set()).update(
                () if item_id is None else [str(item_id)]
            )
    for doc_id, text in texts.items():
        tokens = alphanumeric_tokens(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if (ngram := tuple(tokens[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        digest = sha256(",".join(sorted(matched_item_ids)).encode()).hexdigest()
        result[doc_id] = (
            len(tokens),
            len(matched_positions),
            len(matched_item_ids),
            digest,
            bool(matched_positions),
        )
    return result


def minimal_spans(tokens, ngram, slop):
    def has_subsequence(start, stop):
        remaining = iter(tokens[start:stop])
        return all(token in remaining for token in ngram)

    spans = (
        (start, start + size)
        for start in range(len(tokens))
        for size in range(1, len(ngram) + slop + 1)
    )
    return [
        (a, b)
        for a, b in spans
        if has_subsequence(a, b)
        and not has_subsequence(a + 1, b)
        and not has_subsequence(a, b - 1)
    ]


def remove_repeated_spans(texts, length=100):
    """Return each text's byte length, removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        )
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        result[doc_id] = (
            len(data),
            [{"start": run[0], "stop": run[-1] + 1} for run in runs],
            remaining_bytes,
        )
    return result


def cosine_links(vectors, threshold=0.9):
    unit_vectors = {}
    for vector_id, vector in vectors.items():
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            unit_vectors[vector_id] = [x / math.hypot(*vector) for x in vector]

    def is_similar(a, b):
        comparable = (
            a in unit_vectors
            and b in unit_vectors
            and len(unit_vectors[a]) == len(unit_vectors[b])
        )
        return (
            comparable
            and math.fsum(
                x * y for x, y in zip(unit_vectors[a], unit_vectors[b], strict=True)
            )
            >= threshold
        )

    return {
        vector_id: (degree, root, vector_id == root)
        for vector_id, (degree, root) in links_and_components(
            vectors, is_similar
        ).items()
    }


def allocate_seats_sequentially(votes, seats):
    allocation = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        allocation[
            max(
                range(len(votes)),
                key=lambda i: (Fraction(votes[i], 2 * allocation[i] + 1), -i),
            )
        ] += 1
    return allocation


def mix_targets(sizes, weights, max_epochs=3):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
