"""Pure-Python reference implementations of the operators. Input rows start with a document ID and its text."""

import hashlib
from collections import defaultdict

import xxhash


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def find_exact_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[b"".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            doc_id,
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(content).hexdigest(),
        )
        for content, members in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(members))
    ]


def fingerprint(text: str | None) -> int:
    words = [word.lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_groups(
    fingerprints: set[int], max_distance: int = 3
) -> set[frozenset[int]]:
    groups: set[frozenset[int]] = set()
    for simhash in fingerprints:
        matching_groups = {
            group
            for group in groups
            if any((simhash ^ member).bit_count() <= max_distance for member in group)
        }
        groups = groups - matching_groups | {
            frozenset({simhash}).union(*matching_groups)
        }
    return groups
