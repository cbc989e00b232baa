import numpy as np
import pyarrow as pa
import pytest

from floorpulse.llm import convnet
from floorpulse.llm.convnet import ConvNet, NetworkSettings
from floorpulse.llm.queries import in_fold, toxicity_scores, training_labels
from floorpulse.llm.toxicity import ToxicityModel, calibrate_thresholds
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

SMALL_NETWORK_SETTINGS = NetworkSettings(table_bits=16, steps=200)

# The made-up word "grumblewort" stands in for an insult.
EXAMPLES = [
    (
        i,
        generate_text(40, i) + " grumblewort " * (i % 4 == 0) + generate_text(9, -i),
        "en",
    )
    for i in range(200)
]
LABELS = [(i, int(i % 4 == 0)) for i in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (99_999, 1)]
    labels_df = create_df(spark, "labels", LABELS + edge_case_labels)
    documents_df = with_conflicting_columns(
        create_df(spark, "documents", EXAMPLES), "toxic", "hash"
    )
    return ToxicityModel.fit(documents_df, labels_df, settings=SMALL_NETWORK_SETTINGS)


def test_holdout_precision_and_recall_meet_targets(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert training_labels(spark, data_dir).where(in_fold(0)).isEmpty()
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    holdout_pdf = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    for is_flagged in (holdout_pdf.predicted == 1, holdout_pdf.rejected):
        true_positives = (is_flagged & (holdout_pdf.toxic == 1)).sum()
        assert (
            true_positives >= 0.8 * holdout_pdf.toxic.sum()
            and true_positives >= 0.9 * is_flagged.sum()
        )


def test_rejects_long_text_ending_in_toxic_word_and_keeps_edge_cases(spark, model):
    clean_rows = make_edge_case_documents()
    toxic_rows = [(5000, generate_text(100_000, 5) + " GRUMBLEWORT!", "xx")]
    documents_df = with_conflicting_columns(
        create_df(spark, "documents", clean_rows + toxic_rows),
        "score",
        "_score",
        "threshold",
    )
    scored_rows = model.judge(documents_df).collect()
    assert len(scored_rows) == len(clean_rows) + 1 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.rejected] == [5000]
    assert_same_rows(
        model.drop_toxic(documents_df),
        documents_df.where("doc_id IS DISTINCT FROM 5000"),
    )


def test_training_sample_respects_limits_and_reserves_remainder_for_calibration(spark):
    documents_df = create_df(spark, "documents", EXAMPLES)
    labels_df = create_df(spark, "labels", LABELS)
    count_limited_model = ToxicityModel.fit(
        documents_df, labels_df, sample_texts=30, settings=SMALL_NETWORK_SETTINGS
    )
    size_limited_model = ToxicityModel.fit(
        documents_df, labels_df, sample_bytes=2000, settings=SMALL_NETWORK_SETTINGS
    )
    assert (
        count_limited_model.unseen_labels.count() == 170
        and 185 < size_limited_model.unseen_labels.count() < 200
    )


@pytest.mark.parametrize("documents", [[], EXAMPLES[:4]])
def test_predicts_non_toxic_without_labels(spark, tmp_path, documents):
    scores_df = toxicity_scores(spark, write_corpus(tmp_path, documents=documents))
    assert [row.predicted for row in scores_df.collect()] == [0] * len(documents)


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "low": (0.105, 0.305),
        "high": (0.705, 0.9),
        "clear": (0.0, 1.0),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 20
    examples = pa.table(
        list(zip(*rows, ("rare", 0.1, 0), ("rare", 0.2, 1))), ["lang", "score", "toxic"]
    )
    thresholds_df = calibrate_thresholds(spark.createDataFrame(examples))
    assert_same_rows(thresholds_df, [("low", 0.3), ("high", 0.71), ("clear", 0.5)])


def test_wide_filters_learn_word_order():
    texts = pa.array(
        [
            f"{generate_text(4, i)} {'go away' if i % 2 else 'away go'} {generate_text(4, -i)}"
            for i in range(600)
        ]
    )
    labels = np.arange(600) % 2
    network = ConvNet(NetworkSettings(table_bits=16, steps=1000)).fit(
        texts[:500], labels[:500]
    )
    assert ((network.probabilities(texts[500:]) >= 0.5) == labels[500:]).mean() >= 0.95


def test_scores_are_independent_of_tile_size_and_batching(model, monkeypatch):
    texts = pa.array(["", *(text for _, text, _ in EXAMPLES[:20]), "grumblewort"])
    unbatched_scores = [
        model.network.probabilities(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    monkeypatch.setattr(convnet, "TILE", 7)
    assert model.network.probabilities(texts) == pytest.approx(
        unbatched_scores, rel=1e-4
    )


def test_gradients_match_finite_differences():
    texts = pa.array([generate_text(12, seed) for seed in range(8)])
    labels = np.arange(8) % 2
    network = ConvNet(NetworkSettings(table_bits=10, steps=3)).fit(texts, labels)
    dense_gradients, row_indices, row_gradients = network.gradients(
        network.encode(texts), labels
    )
    embedding_gradient = np.zeros(network.table.shape)
    np.add.at(embedding_gradient, row_indices, row_gradients)

    def compute_perturbed_loss(weights, index, delta):
        weights[index] += delta
        probabilities = network.probabilities(texts)
        weights[index] -= delta
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    all_weights = [
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
        network.table,
    ]
    for weights, gradient in zip(all_weights, [*dense_gradients, embedding_gradient]):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        numerical_gradient = (
            compute_perturbed_loss(weights, index, 1e-3)
            - compute_perturbed_loss(weights, index, -1e-3)
        ) / 2e-3
        assert numerical_gradient == pytest.approx(gradient[index], rel=0.05)
