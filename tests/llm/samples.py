"""Small test corpora. All names, addresses, numbers and keys in them are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

SYLLABLES = {"north": "ka lo mi nu pe ra si to", "south": "ba çe di fo gü hy jé wu"}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two",
    "\x00 \x1c ü\xa0ß 😀",
    "x" * 3000,
]


def generate_text(seed: int, word_count: int, language: str = "north") -> str:
    """Generate synthetic words with occasional punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return "".join(
        word + rng.choice([" "] * 30 + [". ", ", ", ".\n"]) for word in words
    ).strip()


def perturb_text(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace or delete words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "zed", f"new{seed}"])
    return " ".join(words)


def make_adversarial_texts() -> list[str | None]:
    """Build edge cases, exact and near duplicates, passages in varied contexts, and periodic texts."""
    original = generate_text(1, 220)
    passage = generate_text(2, 90)
    prefixes = [" ".join(passage.split(" ")[: 30 + 2 * n]) for n in range(30)]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 3 * seed) for seed in range(3, 30)),
        *(perturb_text(original, seed, seed % 9) for seed in range(45)),
        *(
            f"{generate_text(100 + n, 60)} {prefix} {generate_text(200 + n, n)}"
            for n, prefix in enumerate(prefixes)
        ),
        original.upper(),
        passage.replace(" ", "\t "),
        f"{generate_text(40, 100)} between {generate_text(40, 100)}",
        "again " * 300,
        "tick tock " * 140,
        "again " * 55,
        "overlaps " * 47,
        generate_text(41, 30_000) + " " + passage,
    ]


def make_adversarial_documents() -> list[Document]:
    """Assign random ids to :func:`make_adversarial_texts` and append edge-case rows.

    The extra rows cover null ids, duplicate ids and an exact duplicate row.
    """
    texts = make_adversarial_texts()
    ids = random.Random(0).sample(range(-20, 1000), len(texts))
    id_edge_cases = [
        (None, generate_text(1, 220)),
        (None, generate_text(50, 99)),
        (2000, generate_text(51, 99)),
    ]
    return [
        *zip(ids, texts),
        *id_edge_cases,
        (2000, generate_text(52, 99)),
        (2000, generate_text(52, 99)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[Document], *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions.

    Use ``extra_columns`` to test for column name collisions.
    """
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string()) for name in extra_columns
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_df_from_texts(
    spark: SparkSession, texts: Sequence[str | None], *extra_columns: str
) -> DataFrame:
    return make_documents_df(spark, list(enumerate(texts)), *extra_columns)


def to_binary_array(texts: Sequence[str | None]) -> pa.Array:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
