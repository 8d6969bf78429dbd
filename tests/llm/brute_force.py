"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Collection, Sequence
from fractions import Fraction
from itertools import combinations

from tests.llm.samples import Document

Span = tuple[str, int, int]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, width: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def format_spans(spans: Sequence[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def jaccard_groups(docs: Sequence[Document], width: int, threshold: str) -> list[tuple]:
    """Return each row's document id, shingle count, connected component id and link count."""
    sets = []
    for _, text in docs:
        words = [word.encode().lower() for word in split_words(text)]
        sets.append(
            set(sliding_windows(words, min(width, len(words)))) if words else set()
        )
    components = [{row} for row in range(len(docs))]
    link_counts = Counter()
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= Fraction(threshold) * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            link_counts.update([left, right])
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    ids = [doc_id for doc_id, _ in docs]
    component_ids = [
        min({ids[member] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (ids[row], len(sets[row]), component_ids[row], link_counts[row])
        for row in range(len(docs))
    ]


def remove_duplicate_passages(docs: Sequence[Document], width: int) -> list[list[str]]:
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in docs
    ]
    min_rank = {}
    for rank, words in ranked_docs:
        for window in sliding_windows(words, width):
            min_rank[window] = min(rank, min_rank.get(window, rank))
    results = []
    for rank, words in ranked_docs:
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, width))
            if min_rank[window] < rank
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(width)
        }
        results.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return results


def remove_duplicate_substrings(
    texts: Sequence[str | None], width: int
) -> list[tuple[bytes, int]]:
    """Return each text's remaining bytes and the number of contiguous spans removed."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        window for text in encoded for window in sliding_windows(text, width)
    )
    results = []
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, width)):
            if window_counts[window] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((remaining, len(re.findall(b"x+", duplicate_mask))))
    return results


def find_contamination(
    docs: Sequence[Document], items: Collection[Document], threshold: float
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        return set(sliding_windows(re.findall(r"[^\W_]+", (text or "").casefold()), 5))

    shingled_items = [(item_id, extract_shingles(text)) for item_id, text in set(items)]
    shingled_docs = [(doc_id, extract_shingles(text)) for doc_id, text in docs]
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    ]


def find_pii(text: str | None) -> list[Span]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            13 <= len(weighted) <= 19
            and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
        )

    def is_valid_ipv4(match: str) -> bool:
        return all(float(octet) <= 255 for octet in match.split("."))

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_valid_ipv4),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_secrets(text: str | None) -> list[Span]:
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    detectors = {
        "assign": (assignment, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def rule_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    window_counts = Counter(sliding_windows(words, 8))
    starts = [
        start
        for start, window in enumerate(sliding_windows(words, 8))
        if window_counts[window] > 1
    ]
    n_repeated_words = len({start + offset for start in starts for offset in range(8)})
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
    )


def count_greedy_tokens(word: bytes, vocabulary: Collection[bytes]) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        size = next(
            (
                size
                for size in range(min(len(remaining), 130), 0, -1)
                if remaining[:size] in vocabulary
            ),
            0,
        )
        if not size:
            return 0
        remaining, count = remaining[size:], count + 1
    return count
