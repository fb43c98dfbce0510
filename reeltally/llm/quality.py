"""A quality classifier, co-trained on two views of each document.

One classifier uses the words of the text. The other uses page metadata: source, language, size, compressed size and
layout. In each co-training round, both score a new subset of the unlabelled documents, and each one's high-confidence
predictions become pseudo-labels for the other. Finally, each is calibrated on out-of-fold predictions, and a third
model combines the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.labelled import sample_labels
from reeltally.llm.logistic import LogisticModel, ThresholdEncoder, sigmoid
from reeltally.llm.quality_features import (
    CATALOG_BUCKETS,
    catalog_buckets,
    extract_text_features,
)
from reeltally.llm.staging import StagedTable
from reeltally.llm.vectors import as_lists, as_matrix
from reeltally.operators.ranking import top_n_per_group

MAX_LABELLED = 10_000
CO_TRAINING_ROUNDS = 3
PSEUDO_LABELS_PER_ROUND = 1_000
MIN_CONFIDENCE = 0.95
THRESHOLD = 0.5

VIEWS = ("content", "metadata")

_NUM_FOLDS = 3
_SCORES_SCHEMA = "struct<content_score: double, metadata_score: double, score: double>"


@dataclass(frozen=True)
class _FeatureEncoder:
    content: ThresholdEncoder
    layout: ThresholdEncoder

    def __call__(self, features: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return the input matrix for each view's classifier."""
        one_hot = as_matrix(features["catalog"])[:, :, None] == np.arange(
            CATALOG_BUCKETS
        )
        metadata = np.hstack(
            [
                self.layout(as_matrix(features["layout"])),
                one_hot.reshape(len(features), -1),
            ]
        )
        return {
            "content": self.content(as_matrix(features["content"])),
            "metadata": metadata,
        }


class _ViewLearner:
    """One view's classifier and training set: labelled rows, followed by rows pseudo-labelled by the other view."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        self._inputs = inputs
        self._labels = labels
        self._labelled = len(labels)
        self.model = LogisticModel.fit(inputs, labels)

    @property
    def taught(self) -> int:
        return len(self._labels) - self._labelled

    def learn(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        self._inputs, self._labels = np.vstack([self._inputs, inputs]), np.concatenate(
            [self._labels, labels]
        )
        self.model = LogisticModel.fit(self._inputs, self._labels)

    def held_out_margins(self) -> np.ndarray:
        """Return the out-of-fold margins of the labelled rows as a column vector."""
        row_indices = np.arange(len(self._labels))
        margins = np.zeros(len(self._labels))
        for fold in range(_NUM_FOLDS):
            is_held_out = (row_indices % _NUM_FOLDS == fold) & (
                row_indices < self._labelled
            )
            margins[is_held_out] = LogisticModel.fit(
                self._inputs[~is_held_out], self._labels[~is_held_out]
            ).margins(self._inputs[is_held_out])
        return margins[: self._labelled, None]


@dataclass(frozen=True)
class _Scorer:
    encode: _FeatureEncoder
    models: dict[str, LogisticModel]
    calibrations: dict[str, LogisticModel]
    combination: LogisticModel

    def __call__(self, features: pa.RecordBatch) -> list[np.ndarray]:
        margins = {
            view: self.models[view].margins(inputs)[:, None]
            for view, inputs in self.encode(features).items()
        }
        calibrated = np.column_stack(
            [self.calibrations[view].margins(margins[view]) for view in VIEWS]
        )
        return [*sigmoid(calibrated).T, sigmoid(self.combination.margins(calibrated))]


class QualityModel:
    """A classifier fitted on ``docs`` (``doc_id``, ``text``, ``source``, ``lang``) and 0/1 ``quality`` labels.

    Training holds at most ``max_labelled`` labelled rows in memory, plus about ``PSEUDO_LABELS_PER_ROUND`` per view
    in each of ``exchanges`` rounds, sampled from the remaining documents. Null labels are skipped, and labelled rows
    are deduplicated. If the labels do not include both classes, no model is trained: every score is the mean label,
    or 1 if there are no labels, as with empty input.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = MAX_LABELLED,
        exchanges: int = CO_TRAINING_ROUNDS,
    ) -> None:
        extracted = docs.select("doc_id", _extract_features(docs).alias("features"))
        features = StagedTable(extracted.select("doc_id", "features.*"))
        sampled_labels = sample_labels(features.rows, labels, "quality", max_labelled)
        deduplicated = top_n_per_group(
            features.rows.join(sampled_labels, "doc_id"),
            ["doc_id"],
            features.rows.columns,
            1,
        )
        labelled = deduplicated.toArrow().sort_by("doc_id")
        is_good = labelled["label"].to_numpy()
        self.good_share = float(is_good.mean()) if len(is_good) else 1.0
        self.pseudo_labels = dict.fromkeys(VIEWS, 0)
        unlabelled = features.rows.join(sampled_labels, "doc_id", "left_anti")
        self._scorer = (
            self._co_train(labelled, is_good, unlabelled, exchanges)
            if 0 < self.good_share < 1
            else None
        )
        features.discard()

    def scores(self, docs: DataFrame) -> Column:
        """Return a struct of ``content_score``, ``metadata_score`` and the combined ``score``.

        Each is the probability that the document is high quality. Texts are never truncated, and null is treated as
        empty. A null or missing source or language is treated as its own category.
        """
        scorer = self._scorer
        field_names = [*(f"{view}_score" for view in VIEWS), "score"]
        if scorer is None:
            return F.struct(
                *(F.lit(self.good_share).alias(name) for name in field_names)
            )

        @F.arrow_udf(_SCORES_SCHEMA)
        def score_batch(features: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                scorer(pa.RecordBatch.from_struct_array(features)), field_names
            )

        return score_batch(_extract_features(docs))

    def _co_train(
        self,
        labelled: pa.Table,
        is_good: np.ndarray,
        unlabelled: DataFrame,
        exchanges: int,
    ) -> _Scorer:
        encoder = _FeatureEncoder(
            ThresholdEncoder.fit(as_matrix(labelled["content"])),
            ThresholdEncoder.fit(as_matrix(labelled["layout"])),
        )
        learners = {
            view: _ViewLearner(inputs, is_good)
            for view, inputs in encoder(labelled).items()
        }
        # Preserve the class balance, and cap each round's pseudo-label budget at the number of labelled rows.
        budget = min(PSEUDO_LABELS_PER_ROUND, len(is_good))
        quotas = {True: budget * self.good_share, False: budget * (1 - self.good_share)}
        for round_index in range(exchanges):
            pool = unlabelled.filter(
                F.pmod(F.hash("doc_id"), F.lit(exchanges)) == round_index
            )
            candidates = _select_pseudo_labels(
                pool,
                encoder,
                {view: learner.model for view, learner in learners.items()},
            )
            pseudo_labelled = _sample_pseudo_labels(candidates, quotas)
            for view, learner in learners.items():
                if new_examples := pseudo_labelled.filter(
                    pc.not_equal(pseudo_labelled["teacher"], view)
                ):
                    learner.learn(
                        encoder(new_examples)[view], new_examples["label"].to_numpy()
                    )

        self.pseudo_labels = {
            view: learner.taught for view, learner in learners.items()
        }
        margins = {
            view: learner.held_out_margins() for view, learner in learners.items()
        }
        calibrations = {
            view: LogisticModel.fit(margins[view], is_good) for view in VIEWS
        }
        calibrated = np.column_stack(
            [calibrations[view].margins(margins[view]) for view in VIEWS]
        )
        models = {view: learner.model for view, learner in learners.items()}
        return _Scorer(
            encoder, models, calibrations, LogisticModel.fit(calibrated, is_good)
        )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns and duplicates."""
    return docs.filter(QualityModel(docs, labels).scores(docs)["score"] >= threshold)


def _extract_features(docs: DataFrame) -> Column:
    @F.arrow_udf(
        "struct<content: array<float>, layout: array<float>, catalog: array<bigint>>"
    )
    def extract_batch(texts: pa.Array, catalog: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [*map(as_lists, extract_text_features(texts)), catalog],
            ["content", "layout", "catalog"],
        )

    return extract_batch("text", catalog_buckets(docs))


def _select_pseudo_labels(
    pool: DataFrame, encoder: _FeatureEncoder, models: dict[str, LogisticModel]
) -> DataFrame:
    """Return the rows a view predicts with high confidence, adding that view as ``teacher`` and its ``label``."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for view, inputs in encoder(batch).items():
                probabilities = sigmoid(models[view].margins(inputs))
                predictions = batch.append_column(
                    "teacher", pa.repeat(view, len(batch))
                )
                predictions = predictions.append_column(
                    "label", pa.array(probabilities > 0.5)
                )
                yield predictions.filter(
                    np.maximum(probabilities, 1 - probabilities) >= MIN_CONFIDENCE
                )

    return pool.mapInArrow(
        predict_batches, f"{pool.schema.toDDL()}, teacher string, label boolean"
    )


def _sample_pseudo_labels(candidates: DataFrame, quotas: dict[bool, float]) -> pa.Table:
    """Downsample each (teacher, label) stratum to roughly its quota, filtering by hash before collecting."""
    strata = {f"{view}_{label}": (view, label) for view in VIEWS for label in quotas}
    conditions = {
        stratum: (F.col("teacher") == view) & (F.col("label") == label)
        for stratum, (view, label) in strata.items()
    }
    staged = StagedTable(
        candidates,
        **{stratum: F.count_if(condition) for stratum, condition in conditions.items()},
    )
    rates = (
        F.when(conditions[stratum], quotas[label] / max(staged.metrics[stratum], 1))
        for stratum, (_, label) in strata.items()
    )
    hashed = staged.rows.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(*candidates.columns), 11) / 2.0**53
    )
    sampled = (
        hashed.filter(F.col("draw") < F.coalesce(*rates))
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    staged.discard()
    return sampled
