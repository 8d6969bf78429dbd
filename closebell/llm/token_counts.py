"""Count greedy WordPiece tokens in linear time (based on Song et al., "Fast WordPiece", 2021).

Naive longest-match tokenization backtracks whenever a partial match fails. Here each node in the
vocabulary trie stores a precomputed failure link and the number of pieces emitted on failure, so
each byte is read once and the pieces are never materialized.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebell.llm.tasks import Columns, annotate, broadcast_model
from closebell.llm.words import TokenisedBatch

ROOT, NOWHERE = 0, -1
WORD_CACHE_SIZE = 2**18
MAX_CACHED_WORD_LENGTH = 32


class WordPieceCounter:
    """Longest-match automaton over ``pieces``, where a leading space marks a word-initial piece."""

    def __init__(self, pieces: Iterable[bytes]):
        self.children: list[dict[int, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self.failure = [NOWHERE] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                self.failure[node], self.popped[node] = (
                    (ROOT, 1)
                    if node in terminal_nodes
                    else self._after_failure(parent, byte)
                )
                queue.append(node)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in the word, or 0 if the vocabulary can't tokenize it."""
        children, node, total = self.children, ROOT, 0
        for byte in b" " + word:
            while byte not in children[node]:
                total += self.popped[node]
                if (node := self.failure[node]) == NOWHERE:
                    return 0
            node = children[node][byte]
        while node != ROOT:
            total += self.popped[node]
            if (node := self.failure[node]) == NOWHERE:
                return 0
        return total

    def _insert(self, piece: bytes) -> int:
        node = ROOT
        for byte in piece:
            node = self.children[node].setdefault(byte, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _after_failure(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches; return the next node and the pop count."""
        pop_count = self.popped[node]
        while (node := self.failure[node]) != NOWHERE:
            if byte in self.children[node]:
                return self.children[node][byte], pop_count
            pop_count += self.popped[node]
        return NOWHERE, 0


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` using the WordPiece vocabulary ``pieces``.

    Words are split on ASCII whitespace. A word that can't be tokenized counts as one unknown token.
    Rows are counted independently, and a null or blank text has no tokens.
    """
    get_counter = broadcast_model(docs.sparkSession, WordPieceCounter(pieces))
    cache: dict[bytes, int] = {}

    def count_and_cache(word: bytes) -> int:
        count = get_counter().count(word)
        if len(cache) < WORD_CACHE_SIZE and len(word) <= MAX_CACHED_WORD_LENGTH:
            cache[word] = count
        return count

    def count_batch(texts: pa.Array) -> Columns:
        words = TokenisedBatch(texts)
        encoded = words.spellings().dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [cache.get(word) or count_and_cache(word) for word in unique_words], int
        )
        tokens_per_word = counts[encoded.indices.to_numpy()]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(values)][words.bounds])

        return {
            "n_words": words.counts,
            "n_tokens": sum_per_text(np.maximum(tokens_per_word, 1)),
            "n_unknown": sum_per_text(tokens_per_word == 0),
        }

    return annotate(
        docs, count_batch, "n_words bigint, n_tokens bigint, n_unknown bigint"
    )
