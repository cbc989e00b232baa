"""Toxicity scoring and filtering of documents with per-language calibrated thresholds.

The network is trained on a bounded sample of the labelled documents, then scores the full text of
every document on the executors. Thresholds are calibrated on the remaining labelled documents in a
single aggregation.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from floorpulse.functions.values import ColumnOrName
from floorpulse.llm.columns import unused_column_name
from floorpulse.llm.convnet import ConvNet, NetworkSettings
from floorpulse.llm.texts import map_texts, sanitize_text
from floorpulse.operators.joins import lookup_join
from floorpulse.storage.scratch import materialize

MAX_SAMPLE_TEXTS = 12_000
MAX_SAMPLE_BYTES = 24 << 20

# One in this many labelled texts is held out for calibration, even if the training sample is not full.
CALIBRATION_MODULUS = 8

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
MIN_EXAMPLES = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the labels (`doc_id`, `toxic`) of the documents held out from training."""

    network: ConvNet
    unseen_labels: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_texts: int = MAX_SAMPLE_TEXTS,
        sample_bytes: int = MAX_SAMPLE_BYTES,
        settings: NetworkSettings = NetworkSettings(),
    ) -> "ToxicityModel":
        """Train on up to `sample_texts` distinct, untruncated texts totalling at most `sample_bytes`.

        Texts are sampled by hash, so the sample is deterministic and duplicates count once.
        Labels other than 0 and 1 or with a null doc_id are ignored, and conflicting labels resolve to 1.
        If there are no labels, no text is classified as toxic.
        """
        labels = (
            labels.filter(col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        texts = documents.select(
            "doc_id", sanitize_text("text").alias("text")
        ).withColumn("hash", xxhash64("text"))
        sizes = texts.select("doc_id", "hash", octet_length("text").alias("bytes"))
        labelled = materialize(sizes.join(labels, "doc_id"))

        sample_keys = (
            labelled.filter(
                (pmod("hash", CALIBRATION_MODULUS) != 0)
                & (col("bytes") <= sample_bytes)
            )
            .groupBy("hash", "bytes")
            .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
            .orderBy("hash")
            .limit(sample_texts)
            .toArrow()
        )
        sample_keys = sample_keys.filter(
            pa.array(
                sample_keys["bytes"].to_numpy().cumsum() <= sample_bytes, pa.bool_()
            )
        )
        broadcast_keys = broadcast(documents.sparkSession.createDataFrame(sample_keys))
        sample = (
            texts.join(broadcast_keys, ["doc_id", "hash"])
            .select("hash", "text", "toxic")
            .distinct()
        )
        sample = sample.toArrow().sort_by("hash")
        network = ConvNet(settings).fit(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy()
        )
        return cls(
            network,
            labelled.join(broadcast_keys, "hash", "left_anti")
            .select("doc_id", "toxic")
            .distinct(),
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the toxicity probability (0 to 1), based only on the full text. Null is scored as empty."""
        network = self.network
        return map_texts(
            text, lambda texts: pa.array(network.probabilities(texts)), "double"
        )

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang`, `score`, the language's `threshold` and a `rejected` flag for each row.

        Scores at or above the threshold are rejected. Null or unknown languages use the default threshold.
        Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
        """
        scored = materialize(
            documents.select("doc_id", "lang", self.score("text").alias("score"))
        )
        joined = self._with_thresholds(scored, "score", "threshold")
        return joined.withColumn("rejected", col("score") >= col("threshold"))

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter out the rows that `judge` rejects and return the rest unchanged."""
        score = unused_column_name(documents, "score")
        threshold = unused_column_name(documents, "threshold")
        joined = self._with_thresholds(
            materialize(documents.withColumn(score, self.score("text"))),
            score,
            threshold,
        )
        return joined.filter(col(score) < col(threshold)).drop(score, threshold)

    def _with_thresholds(
        self, scored: DataFrame, score_col: str, threshold_col: str
    ) -> DataFrame:
        examples = scored.select("doc_id", "lang", col(score_col).alias("score")).join(
            self.unseen_labels, "doc_id"
        )
        thresholds = materialize(calibrate_thresholds(examples)).withColumnRenamed(
            "threshold", threshold_col
        )
        joined = lookup_join(scored, thresholds, ["lang"], "left")
        return joined.withColumn(
            threshold_col, coalesce(threshold_col, lit(DEFAULT_THRESHOLD))
        )


def calibrate_thresholds(
    examples: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Return the `threshold` that maximizes F1 for each `lang`, given (`lang`, `score`, `toxic`) rows.

    Thresholds are searched in steps of 0.01, with ties broken by distance to the default. Null languages
    and those with fewer than `min_examples` of either label are omitted, so they fall back to the default.
    """
    step = col("step")
    toxic = col("toxic")
    clean = col("clean")
    histogram = (
        examples.filter(col("lang").isNotNull())
        .groupBy("lang", floor(col("score") * THRESHOLD_STEPS).alias("bin"))
        .agg(count_if(toxic == 1).alias("toxic"), count_if(toxic == 0).alias("clean"))
    )
    is_rejected = col("bin") >= step
    true_positives = F.sum(when(is_rejected, toxic))
    predicted_positives = F.sum(when(is_rejected, toxic + clean))
    candidates = (
        histogram.withColumn(
            "step", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (step / THRESHOLD_STEPS).alias("threshold"))
        .agg(
            zeroifnull(
                try_divide(2 * true_positives, predicted_positives + F.sum(toxic))
            ).alias("f1"),
            least(F.sum(toxic), F.sum(clean)).alias("examples"),
        )
        .filter(col("examples") >= min_examples)
    )
    sort_key = struct("f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    return candidates.groupBy("lang").agg(
        max_by("threshold", sort_key).alias("threshold")
    )
