"""Tests for the corpus pipeline. The email address in the test documents is synthetic."""

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from closebell.llm import queries
from closebell.llm.corpus import DOCUMENT_COLUMNS, Corpus
from closebell.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, perturb_text, generate_text

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
    ).append(pa.field("n_chars", "int64")),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
}
QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]
BENCHMARK_ITEM = generate_text(999, 25)
CLEAN_DOC_IDS = list(range(100))
JUNK = 200
NEAR_COPY = 201
LEAK = 202
PRIVATE = 203
REPEATED = 204


def write_corpus(output_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    languages = ["north" if n % 4 else "south" for n in CLEAN_DOC_IDS]
    documents = [
        *(
            (n, generate_text(n, 150, language), language, "web")
            for n, language in enumerate(languages)
        ),
        *enumerate(EDGE_CASE_TEXTS, 100),
        (JUNK, generate_text(JUNK, 150).upper().replace(" ", "### ")),
        (NEAR_COPY, perturb_text(generate_text(1, 150), 0, 1)),
        (LEAK, f"{generate_text(LEAK, 20_000)} {BENCHMARK_ITEM}"),
        (PRIVATE, f"{generate_text(PRIVATE, 150)} ann@mail.example"),
        *[(REPEATED, generate_text(REPEATED, 150))] * 2,
        (None, generate_text(205, 150)),
    ]
    labels = [*((n, 1) for n in range(60)), (60, None), (None, 0)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir,
        documents=documents,
        labels=labels,
        benchmark=[(0, BENCHMARK_ITEM), (1,)],
    )


def test_each_stage_affects_only_its_target_documents(spark, planted):
    conflicting_columns = [
        "kept",
        "row_key",
        "spans",
        "clean_text",
        "rate",
        "label",
        "document",
        "copy_no",
    ]
    docs_df = Corpus(spark, planted).documents()
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(DOCUMENT_COLUMNS)
        input_df = docs_df.withColumns(
            dict.fromkeys(conflicting_columns, F.lit("extra"))
        )
        docs_df = materialize(stage(spark, input_df, planted), "test")
        stage_outputs.append(
            sorted(docs_df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
        )
    *filtered, masked, mixed = stage_outputs
    assert [[row.doc_id for row in rows] for rows in filtered] == [
        [*CLEAN_DOC_IDS, NEAR_COPY, LEAK, PRIVATE, REPEATED, REPEATED, None],
        [*CLEAN_DOC_IDS, LEAK, PRIVATE, REPEATED, None],
        [*CLEAN_DOC_IDS, PRIVATE, REPEATED, None],
    ]
    (changed,) = [
        row
        for row, original in zip(masked, filtered[-1], strict=True)
        if row != original
    ]
    assert (
        changed.text == f"{generate_text(PRIVATE, 150)} <email>"
        and changed.n_chars == len(changed.text)
    )
    assert sum(row.lang == "south" for row in mixed) / len(mixed) == pytest.approx(
        0.5, abs=0.1
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
