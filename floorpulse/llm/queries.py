"""Named queries that run the corpus operators on a directory of `<table>.parquet` tables.

Each query applies one operator with default parameters to a full table. Long outputs, such as spans
and token ids, are summarized by count and SHA-256 digest so that runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from floorpulse.llm.bpe import BytePairCodec
from floorpulse.llm.decontamination import with_benchmark_overlap
from floorpulse.llm.language_model import score_texts
from floorpulse.llm.personal_data import find_pii_spans
from floorpulse.llm.sharding import assign_shards
from floorpulse.llm.simhash import find_near_duplicate_groups
from floorpulse.llm.texts import sanitize_text
from floorpulse.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel
from floorpulse.llm.vector_search import VectorIndex, quantize_embeddings
from floorpulse.llm.warc import read_archives, resolve_revisits, write_archives
from floorpulse.sources.files import table_path
from floorpulse.storage.folders import Folder
from floorpulse.storage.scratch import create_scratch_dir

NUM_FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
QUERY_SPACING, NEIGHBOURS = 50, 5
NUM_SHARDS = 8
COUNTED_PII_KINDS = ["email", "ip", "card", "phone"]
WORD_BPE_FILE = "word_bpe_49k.json"

# A file up to this size may contain a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, repartitioning it across all cores if it is a single small file."""
    location = Folder(spark, table_path(data_dir, name))
    df = spark.read.parquet(location.path)
    if location.is_file() and location.size() <= ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of doc_id assigns the row to `fold`; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the toxicity model's test fold."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~in_fold(TOXICITY_TEST_FOLD)
    )


def build_token_report(encoded: DataFrame) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and `decoded` text."""
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, storing duplicates as revisit records, and read them back."""
    archive_dir = create_scratch_dir(spark, "warc") + "/archives"
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir, payloads=False))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, thresholded at 0.5 (`predicted`) and per language (`rejected`)."""
    documents = read_corpus(spark, data_dir)
    scored = ToxicityModel.fit(documents, training_labels(spark, data_dir)).judge(
        documents
    )
    return scored.select(
        "doc_id",
        in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five others with the highest quantized inner product."""
    vectors = quantize_embeddings(read_corpus(spark, data_dir, "embeddings"))
    return VectorIndex.build(vectors).top_k(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), NEIGHBOURS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and trigram log10 probabilities, training on four of five folds."""
    scores = score_texts(
        read_corpus(spark, data_dir), trains=~in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )
    held_out = (~col("trains")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, in hash order so duplicates are adjacent."""
    text = sanitize_text("text")
    documents = read_corpus(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(documents, NUM_SHARDS, ["text_hash", "doc_id"], "size").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return with_benchmark_overlap(
        read_corpus(spark, data_dir).select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    detections = read_corpus(spark, data_dir).select(
        "doc_id", find_pii_spans("text").alias("found")
    )
    return detections.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_path(WORD_BPE_FILE, tokenizer_dir))
    return build_token_report(codec.with_round_trip(read_corpus(spark, data_dir))).drop(
        "token_ids"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
