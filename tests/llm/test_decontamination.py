import pytest

from closebell.llm import queries
from closebell.llm.decontamination import (
    ContainmentIndex,
    find_leaks,
    with_contamination,
)
from tests.builders import sorted_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    perturb_text,
    make_documents_df,
    in_order,
    generate_text,
    read_rows,
)

BENCHMARK_ITEMS = [
    (size, generate_text(size, size)) for size in (5, 6, 9, 14, 20, 21, 36, 37, 60, 300)
]
EDGE_CASE_ITEMS = [
    (400, None),
    (401, ""),
    (402, "one"),
    (None, generate_text(403, 30)),
    (404, "echo " * 12),
]


def test_index_finds_item_at_every_offset():
    index = ContainmentIndex(
        [text.encode() for _, text in BENCHMARK_ITEMS], width=5, threshold=0.8
    )
    for item_index, (_, text) in enumerate(BENCHMARK_ITEMS):
        docs = [
            f"{generate_text(1, offset)} {text} {generate_text(2, offset % 7)}".encode()
            for offset in range(140)
        ]
        assert sorted(index.contained(docs)) == [
            (n, item_index, 1.0) for n in range(140)
        ]


@pytest.mark.parametrize("index_bytes", [2**26, 5000])
def test_find_leaks_matches_brute_force(spark, index_bytes):
    items = [*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS, BENCHMARK_ITEMS[3]]
    texts = [
        *EDGE_CASE_TEXTS,
        "echo " * 5,
        f"{generate_text(7, 40_000)} “{BENCHMARK_ITEMS[3][1].upper()}” {generate_text(403, 30)}",
    ]
    texts += [
        f"{generate_text(1000 + n_edits, 90)} {perturb_text(text, size, n_edits)} {generate_text(2000 + size, 50)}"
        for size, text in BENCHMARK_ITEMS
        for n_edits in range(5)
    ]
    rows = [
        *enumerate(texts),
        (None, BENCHMARK_ITEMS[0][1]),
        (0, BENCHMARK_ITEMS[1][1]),
        (0, BENCHMARK_ITEMS[1][1]),
    ]
    docs = make_documents_df(spark, rows, "item_id", "containment", "_row_key", "body")
    benchmark = make_documents_df(spark, items, "body").withColumnRenamed(
        "doc_id", "item_id"
    )
    leaks = find_leaks(docs, benchmark, index_bytes=index_bytes)
    expected = brute_force.find_contamination(rows, items, 0.8)
    assert sorted_tuples(leaks, "doc_id", "item_id", "containment") == in_order(
        expected
    )
    assert sorted_tuples(
        with_contamination(docs, leaks), "doc_id", "contaminated"
    ) == in_order(
        (row[0], bool(brute_force.find_contamination([row], items, 0.8)))
        for row in rows
    )


def test_empty_benchmark_produces_no_leaks(spark):
    benchmark = make_documents_df(spark, []).withColumnRenamed("doc_id", "item_id")
    assert find_leaks(make_documents_df(spark, BENCHMARK_ITEMS), benchmark).count() == 0


def test_benchmark_leaks_query_matches_brute_force(spark, market):
    rows = read_rows(market, "documents", "doc_id", "text")
    items = read_rows(market, "benchmark", "item_id", "text")
    contaminated_ids = {
        doc_id for doc_id, _, _ in brute_force.find_contamination(rows, items, 0.8)
    }
    flags = sorted_tuples(
        queries.benchmark_leaks(spark, market), "doc_id", "contaminated"
    )
    assert contaminated_ids and flags == in_order(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in rows
    )
