"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

TEXT, LONG = pa.string(), pa.int64()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": LONG}
    ),
    "labels": pa.schema({"doc_id": LONG, "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": LONG, "text": TEXT}),
    "pages": pa.schema({"page_id": LONG, "url": TEXT, "html": TEXT}),
    "embeddings": pa.schema({"vec_id": LONG, "embedding": pa.list_(pa.float32())}),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "One",
    "two  WORDS",
    "a\x00b \x1c c\x85d\xa0e\u2003f",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ Straße ǅ",
    "日本語のテキスト 😀😀 \ufeffmarked ٣٤ Ⅷ",
    "it's they'LL we've 'tis ''re 12345 ... !!! aaaaaaa",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "x" * 30_000,
]


def generate_text(num_words: int, seed: int, vocabulary: int = 400) -> str:
    """Generate text from synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    word_ids = rng.choices(
        range(vocabulary), [1 / (rank + 1) for rank in range(vocabulary)], k=num_words
    )
    return " ".join(
        "".join("bdfgklmnst"[int(digit)] + "a" for digit in str(word_id))
        for word_id in word_ids
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(250_000, seed=0)], 1000))
    return [
        *rows,
        (2000, generate_text(30, 1)),
        (2000, generate_text(30, 1)),
        (2000, generate_text(30, 2)),
        (None, generate_text(30, 3)),
    ]


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def create_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows)).coalesce(2)


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write two Parquet files per table and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        (corpus_dir / f"{name}.parquet").mkdir(parents=True)
        for part in (0, 1):
            pq.write_table(
                table(name, tables.get(name, [])[part::2]),
                corpus_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(corpus_dir)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns whose names may collide with an operator's, plus one with a dot in its name."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in (*names, "a.b")])
