"""Base class and helpers for supervised models that persist a profile table and an MLlib model."""

import logging
from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, rint, zeroifnull

from floorpulse.storage.folders import Folder
from floorpulse.storage.scratch import checkpoint_eagerly

log = logging.getLogger(__name__)


def feature_vector(*features: Column, step: float | None = None) -> Column:
    """Assemble an MLlib feature vector, filling nulls with 0 and rounding to multiples of `step` if given."""
    values = [zeroifnull(value.cast("double")) for value in features]
    return array_to_vector(
        array(*[rint(value / step) * step if step else value for value in values])
    )


def write_scores(directory: Folder, rows: DataFrame, **metrics: Column) -> dict:
    """Compute aggregate metrics on held-out rows, log them and write them to `scores.json`."""
    values = (
        rows.agg(*[metric.alias(name) for name, metric in metrics.items()])
        .first()
        .asDict()
    )
    directory.write_json("scores.json", values)
    log.info("held-out scores of %s: %s", directory.path, values)
    return values


class SupervisedModel(ABC):
    """A model persisted in a directory: `fit` trains it and saves it to a new one, and `load` restores it.

    Machines differ in size and usage patterns, so features are computed relative to a *profile*, a table
    of per-device statistics learned from the training rows.
    """

    model_class: ClassVar[type[Model]]

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._profile: DataFrame | None = None
        self._model: Model | None = None

    @abstractmethod
    def _learn_profile(self, examples: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _with_features(self, rows: DataFrame, profile: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _estimator(self) -> Estimator: ...

    @abstractmethod
    def _outputs(self, is_trained: bool) -> dict[str, Column]:
        """Return the prediction columns from the MLlib model's output, or fallback values if untrained."""

    def _training_rows(self, featurized: DataFrame) -> DataFrame:
        """Return the estimator's input rows. Subclasses may aggregate identical examples into counts."""
        return featurized

    def _can_learn_from(self, examples: DataFrame) -> bool:
        return not examples.isEmpty()

    def fit(self, examples: DataFrame) -> Self:
        if self.folder.names():
            raise FileExistsError(f"{self.folder.path} already holds a model")
        profile = self._learn_profile(examples)
        self.folder.publish("profile", profile)
        self._profile = self.folder.spark.read.schema(profile.schema).parquet(
            self.folder / "profile"
        )
        training = checkpoint_eagerly(
            self._training_rows(self._with_features(examples, self._profile))
        )
        if self._can_learn_from(training):
            self._model = self._estimator().fit(training)
            self._model.save(self.folder / "model")
        return self

    def load(self) -> Self:
        self._profile = self.folder.spark.read.parquet(self.folder / "profile")
        if self.folder.has("model"):
            self._model = self.model_class.load(self.folder / "model")
        return self

    def predict(self, rows: DataFrame) -> DataFrame:
        scored = self._with_features(rows, self._profile)
        if self._model:
            scored = self._model.transform(scored)
        outputs = self._outputs(is_trained=self._model is not None)
        return scored.select(
            *rows.columns, *[value.alias(name) for name, value in outputs.items()]
        )
