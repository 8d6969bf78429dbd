"""Detect credentials using known patterns and the tokenizer compression ratio.

A vocabulary trained on real text averages three or more characters per token on words and names,
but little more than one on a random key. Digests and identifiers are excluded before this check,
since they can look just as random without being secret. A key can also match the identifier
pattern, so a match is only excluded if its runs of letters compress like words.
"""

import re
from collections.abc import Iterator, Mapping
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.corpus import text_bytes
from closebell.llm.spans import replace_spans
from closebell.llm.tasks import Columns, annotate, broadcast_model
from closebell.llm.vocabularies import SPLIT_PATTERN

# Secret kind -> (regex, capture group to measure, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"
KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# Hex digests of common lengths, UUIDs, and package integrity hashes.
DIGEST_PATTERN = re.compile(
    r"(?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?:md5|sha1|sha256|sha384|sha512)-.*)"
)
# Words, and names or paths composed of words, abbreviations and numbers.
IDENTIFIER_PATTERN = re.compile(
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])|(?<![A-Za-z0-9])[A-Za-z]|[0-9]++|[+/_-])++"
)
LETTER_RUN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Prefixes that mark embedded data or a labelled digest.
ALLOWED_LABEL_PATTERN = re.compile(
    r"(?i:base64,|(?:md5|sha-?\d+|checksum|digest|etag)\W{1,4})\Z"
)
LABEL_LOOKBEHIND_CHARS = 16


class SecretScanner:
    """Scans individual texts for secrets."""

    def __init__(
        self, ranks: Mapping[bytes, int], min_length: int, max_chars_per_token: float
    ):
        self.ranks = dict(ranks)
        self.max_chars_per_token = max_chars_per_token
        self.candidate = f"{KEY_CHAR_PATTERN}{{{min_length},}}"

    @cached_property
    def tokenizer(self) -> tiktoken.Encoding:
        """The tokenizer, built lazily on first use in a task."""
        return tiktoken.Encoding(
            "secrets",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def worth_reading(self, texts: pa.Array) -> list[bool]:
        """Return whether each text matches any pattern, as a fast single-pass prefilter."""
        patterns = [
            self.candidate,
            *(pattern for pattern, _, _ in SECRET_PATTERNS.values()),
        ]
        return pc.match_substring_regex(texts, "|".join(patterns)).to_pylist()

    def spans(self, text: str) -> list[tuple[int, int, str, str]]:
        """Return each secret's start, end, kind and mask, sorted by start, then pattern order."""
        secret_spans = [
            (*match.span(), kind)
            for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        covered = bytearray(len(text))
        for start, end, _ in secret_spans:
            covered[start:end] = b"\x01" * (end - start)
        for start, end in self._random_strings(text):
            if covered.find(0, start, end) >= 0:
                secret_spans.append((start, end, RANDOM_KIND))
        secret_spans.sort(key=lambda span: span[0])
        return [(start, end, kind, f"<{kind}>") for start, end, kind in secret_spans]

    def _random_strings(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.candidate, text):
            candidate = match[0]
            prefix = text[
                max(match.start() - LABEL_LOOKBEHIND_CHARS, 0) : match.start()
            ]
            if DIGEST_PATTERN.fullmatch(candidate) or self._is_identifier(candidate):
                continue
            if ALLOWED_LABEL_PATTERN.search(prefix):
                continue
            if len(candidate) <= self.max_chars_per_token * self._token_count(
                candidate
            ):
                yield match.span()

    def _is_identifier(self, candidate: str) -> bool:
        if not IDENTIFIER_PATTERN.fullmatch(candidate):
            return False
        letter_runs = LETTER_RUN_PATTERN.findall(candidate)
        # Words tokenize best in their usual prose form: lowercase with a leading space.
        token_count = self._token_count(
            "".join(f" {run.lower()}" for run in letter_runs)
        )
        return (
            not letter_runs
            or sum(map(len, letter_runs)) > self.max_chars_per_token * token_count
        )

    def _token_count(self, text: str) -> int:
        # BPE merging is quadratic in the length of an unbroken run, so encode in chunks.
        chunks = (text[start : start + 1024] for start in range(0, len(text), 1024))
        return sum(len(self.tokenizer.encode_ordinary(chunk)) for chunk in chunks)


def scan_secrets(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    min_length: int = 20,
    max_chars_per_token: float = 1.9,
) -> DataFrame:
    """Add the ``spans`` of secrets, as code point offsets, and ``clean_text`` with them masked.

    A span is either a full match of one of the :data:`SECRET_PATTERNS` or has kind ``random``: a
    string of at least ``min_length`` key characters, not fully covered by those matches, that
    averages at most ``max_chars_per_token`` under the ``ranks`` vocabulary. Rows are scanned
    independently. A null text has no spans and stays null.
    """
    get_scanner = broadcast_model(
        docs.sparkSession, SecretScanner(ranks, min_length, max_chars_per_token)
    )

    def scan_batch(texts: pa.Array) -> Columns:
        scanner = get_scanner()
        return {
            "spans": [
                (
                    scanner.spans(texts[row_idx].as_py().decode(errors="replace"))
                    if has_candidate
                    else []
                )
                for row_idx, has_candidate in enumerate(scanner.worth_reading(texts))
            ]
        }

    schema = (
        "spans array<struct<start: int, end: int, kind: string, replacement: string>>"
    )
    masked = replace_spans(
        F.make_valid_utf8(text_bytes().cast("string")), F.col("spans")
    )
    return annotate(docs, scan_batch, schema).withColumn(
        "clean_text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    )
