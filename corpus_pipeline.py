"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns. Null and empty texts
are treated as clean and as near duplicates of each other. The second stage removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from floorpulse.llm.bpe import BytePairCodec
from floorpulse.llm.decontamination import drop_contaminated
from floorpulse.llm.personal_data import redact_documents
from floorpulse.llm.queries import (
    WORD_BPE_FILE,
    read_corpus,
    build_token_report,
    tokenizer_path,
    training_labels,
)
from floorpulse.llm.simhash import drop_near_duplicates
from floorpulse.llm.toxicity import ToxicityModel
from floorpulse.sources.files import table_path
from floorpulse.storage.scratch import materialize

# Executor heaps have grown by the last stage, so leave more memory headroom than standalone encoding does.
MAX_INDEXED_BYTES = 2 << 20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold for their language."""
    return ToxicityModel.fit(docs, training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders such as [EMAIL] and recompute `n_chars`."""
    return redact_documents(docs).withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    return build_token_report(
        BytePairCodec(tokenizer_path(WORD_BPE_FILE)).with_round_trip(
            docs, MAX_INDEXED_BYTES
        )
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
