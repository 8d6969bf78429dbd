from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from closebell.llm import queries
from closebell.llm.token_counts import WordPieceCounter, count_tokens
from closebell.llm.vocabularies import load_word_pieces
from tests.builders import sorted_tuples
from tests.llm.brute_force import count_greedy_tokens, split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    in_order,
    generate_text,
    read_rows,
)

PIECE = st.tuples(
    st.sampled_from(["", " "]), st.text("abc", min_size=1, max_size=4)
).map("".join)


@settings(deadline=None, max_examples=500)
@given(
    st.sets(PIECE, min_size=8),
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=5),
)
def test_wordpiece_counter_matches_greedy_tokenization(vocabulary, texts):
    pieces = {piece.encode() for piece in vocabulary}
    counter = WordPieceCounter(pieces)
    for word in map(str.encode, texts):
        assert counter.count(word) == count_greedy_tokens(word, pieces)


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    vocabulary = "[UNK] ka kalomi lo mi x one ü ##lo ##mi ##minupe ##nu ##x ##xxx ##. ##,".split()
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary), encoding="utf-8")
    model = WordPiece.from_file(
        str(tmp_path / "vocab.txt"), max_input_chars_per_word=10**6
    )
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "x" * 300,
        *(generate_text(size, size) for size in (1, 50, 20_000)),
    ]
    rows = [*enumerate(texts), (None, "kalomi"), (0, "kalo"), (0, "kalo")]
    docs_df = make_documents_df(spark, rows, "n_tokens", "n_words")
    counts_df = count_tokens(docs_df, load_word_pieces(tmp_path / "vocab.txt"))
    expected = []
    for doc_id, text in rows:
        tokens = [
            token.value for word in split_words(text) for token in model.tokenize(word)
        ]
        expected.append(
            (doc_id, len(split_words(text)), len(tokens), tokens.count("[UNK]"))
        )
    assert sorted_tuples(
        counts_df, "doc_id", "n_words", "n_tokens", "n_unknown"
    ) == in_order(expected)


def test_query_matches_brute_force(spark, small_market):
    pieces = set(load_word_pieces())
    assert sorted_tuples(
        queries.token_counts(spark, small_market), "doc_id", "n_tokens"
    ) == in_order(
        (
            doc_id,
            sum(
                count_greedy_tokens(word.encode(), pieces) for word in split_words(text)
            ),
        )
        for doc_id, text in read_rows(small_market, "documents", "doc_id", "text")
    )
