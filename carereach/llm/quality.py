"""Classify document quality from few labels using co-training (Blum and Mitchell, COLT 1998).

One classifier uses a document's content and the other its page metadata. In each round both score all unlabelled
documents, and each is trained on a sample of the other's confident predictions. Their margins are calibrated on
held-out labelled rows, which are also used to fit each view's weight in the combined score.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode, when, xxhash64

from carereach.llm.frames import with_join_hint, lot, with_struct_fields
from carereach.llm.linear import LinearModel, fit_linear, logistic, sigmoid
from carereach.llm.quality_views import VIEWS, encode_features
from carereach.llm.text import map_text_batches
from carereach.runtime import checkpoint_with_stats

_N_FOLDS = 3
_L2_PENALTY = 0.05
_CALIBRATION_PENALTY = 1.0


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. At most `max_labelled + 2 * rounds * per_round` records are collected to the driver.

    max_labelled: the maximum number of labelled documents to sample.
    rounds: the number of times the views exchange pseudo-labels.
    per_round: the number of pseudo-labels each view provides per round, matching the class balance of the true labels.
    confidence: the minimum calibrated probability for a prediction to be used as a pseudo-label.
    """

    max_labelled: int = 6000
    rounds: int = 3
    per_round: int = 500
    confidence: float = 0.95


class _Examples(NamedTuple):
    records: np.ndarray
    good: np.ndarray


def _records_to_matrix(records: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(records.to_pylist()), np.uint8).reshape(
        len(records), -1
    )


def _hash_origin_columns(columns: Sequence[str]) -> list[Column]:
    return [xxhash64(lit(name), col(name).cast("string")) for name in columns]


@dataclass(frozen=True)
class QualityModel:
    """One classifier per view, whose margins are log odds of good quality, and a `blend` model that combines them.

    `classifiers` is empty if there was not enough training data.
    """

    classifiers: tuple[LinearModel, ...]
    blend: LinearModel
    origin_cols: tuple[str, ...]
    n_pseudo_labels: tuple[int, ...] = (0, 0)

    def view_odds(self, records: np.ndarray) -> np.ndarray:
        """Return each view's log odds for each record, with shape (n_views, n_records)."""
        if not self.classifiers:
            return np.zeros((len(VIEWS), len(records)))
        return np.stack(
            [
                classifier.margins(view(records))
                for view, classifier in zip(VIEWS, self.classifiers)
            ]
        )

    def _scores(self, texts: pa.Array, *origin_hashes: pa.Array) -> pa.Array:
        log_odds = self.view_odds(encode_features(texts, *origin_hashes))
        has_text = pc.match_substring_regex(texts, r"[^\s\v]").to_numpy(
            zero_copy_only=False
        )
        scores = (
            sigmoid(np.vstack([log_odds, self.blend.margins(log_odds.T)])) * has_text
        )
        return pa.StructArray.from_arrays(
            list(scores), ["content_score", "metadata_score", "score"]
        )

    def scores(self, text: Column) -> Column:
        """Return a struct of good-quality probabilities: `content_score`, `metadata_score` and the combined `score`."""
        return_type = (
            "struct<content_score: double, metadata_score: double, score: double>"
        )
        return map_text_batches(
            self._scores, return_type, text, *_hash_origin_columns(self.origin_cols)
        )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _fit_calibration(margins: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling on columns of margins. Columns with a negative weight are uninformative and are zeroed out."""
    active_mask = np.ones(margins.shape[1], bool)
    while (
        model := fit_linear(
            margins * active_mask, labels, logistic, _CALIBRATION_PENALTY
        )
    ).weights.min() < 0:
        active_mask[model.weights.argmin()] = False
    return model


def _fit_view(
    features: np.ndarray, labels: np.ndarray, n_labelled: int
) -> tuple[LinearModel, np.ndarray]:
    """Return a calibrated classifier and out-of-fold log odds for the first `n_labelled` rows, which have true labels."""
    folds = np.full(len(labels), -1)
    folds[labels[:n_labelled].argsort(kind="stable")] = np.arange(n_labelled) % _N_FOLDS
    oof_margins = np.empty((len(labels), 1))
    for fold in range(_N_FOLDS):
        held_out = folds == fold
        oof_margins[held_out, 0] = fit_linear(
            features[~held_out], labels[~held_out], logistic, _L2_PENALTY
        ).margins(features[held_out])
    model = fit_linear(features, labels, logistic, _L2_PENALTY)
    platt = _fit_calibration(oof_margins[:n_labelled], labels[:n_labelled])
    scale = platt.weights[0]
    return LinearModel(
        scale * model.weights, scale * model.bias + platt.bias
    ), platt.margins(oof_margins[:n_labelled])


def _fit_views(
    labelled: _Examples,
    pseudo_labelled: list[list[_Examples]],
    origin_cols: Sequence[str],
) -> QualityModel:
    fitted = []
    for view, batches in zip(VIEWS, pseudo_labelled):
        records, labels = map(np.concatenate, zip(labelled, *batches))
        fitted.append(_fit_view(view(records), labels, len(labelled.good)))
    classifiers, oof_log_odds = zip(*fitted)
    blend = _fit_calibration(np.column_stack(oof_log_odds), labelled.good)
    n_pseudo_labels = tuple(
        sum(len(batch.good) for batch in batches) for batches in pseudo_labelled
    )
    return QualityModel(classifiers, blend, tuple(origin_cols), n_pseudo_labels)


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    positive_rate: float,
    config: CoTrainingConfig,
    seed: int,
) -> pa.Table:
    """Sample each `teacher` view's confident predictions, excluding those the other view confidently contradicts."""
    threshold = _log_odds(config.confidence)

    def predict_labels(records: pa.Array) -> pa.Array:
        log_odds = model.view_odds(_records_to_matrix(records))
        votes = np.sign(log_odds) * (np.abs(log_odds) >= threshold)
        abstain_mask = (votes == 0) | (votes == -votes[::-1])
        predictions = pa.array((votes > 0).T.ravel(), mask=abstain_mask.T.ravel())
        return pa.FixedSizeListArray.from_arrays(predictions, len(VIEWS)).cast(
            pa.list_(pa.bool_())
        )

    predictions = posexplode(
        arrow_udf(predict_labels, "array<boolean>")("record")
    ).alias("teacher", "good")
    candidates = unlabelled.select("id", "record", predictions).filter(
        "good IS NOT NULL"
    )
    sample_rate = lit(1.0)
    for teacher, label, count in (
        candidates.groupBy("teacher", "good").count().collect()
    ):
        target_count = config.per_round * (
            positive_rate if label else 1 - positive_rate
        )
        sample_rate = when(
            (col("teacher") == teacher) & (col("good") == label), target_count / count
        ).otherwise(sample_rate)
    sampled = candidates.withColumn(
        "lot", lot("id", "record", "teacher", lit(seed)) / sample_rate
    ).filter("lot < 1")
    return sampled.orderBy("lot").limit(len(VIEWS) * config.per_round).toArrow()


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    origin_cols: Sequence[str] = ("source", "lang"),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Co-train on `docs`, using `labels` that mark a subset by id as good (1) or junk (0). The texts are read once.

    Documents with null or conflicting labels are treated as unlabelled, and blank texts are excluded from training.
    With fewer than two examples of either class, the model scores every non-blank text 0.5 and so rejects none of them.
    """
    raw_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("boolean").alias("good")
    )
    resolved_labels = raw_labels.groupBy("id").agg(
        expr("IF(bool_and(good) = bool_or(good), bool_or(good), NULL) AS good")
    )

    def encode_records(*columns: pa.Array) -> pa.Array:
        return pa.array(map(bytes, encode_features(*columns)), pa.binary())

    record = map_text_batches(
        encode_records, "binary", col(text_col), *_hash_origin_columns(origin_cols)
    )
    encoded = docs.filter(col(text_col).rlike(r"\S")).select(
        col(id_col).alias("id"), record.alias("record")
    )
    encoded, _, stats = checkpoint_with_stats(
        encoded.join(with_join_hint(resolved_labels), "id", "left"),
        n_labelled=F.count("good"),
    )

    sample_df = encoded.filter("good IS NOT NULL").withColumn(
        "lot", lot("id", "record")
    )
    sample_df = sample_df.filter(col("lot") * stats["n_labelled"] < config.max_labelled)
    sample = sample_df.orderBy("lot").limit(config.max_labelled).toArrow()
    is_good = sample["good"].to_numpy()
    if min(is_good.sum(), (~is_good).sum()) < 2:
        return QualityModel(
            (), LinearModel(np.zeros(len(VIEWS)), 0.0), tuple(origin_cols)
        )

    labelled = _Examples(_records_to_matrix(sample["record"]), is_good)
    pseudo_labelled = [[], []]
    model = _fit_views(labelled, pseudo_labelled, origin_cols)
    for round_index in range(config.rounds):
        pseudo_labels = _sample_pseudo_labels(
            encoded.filter("good IS NULL"),
            model,
            float(is_good.mean()),
            config,
            round_index,
        )
        for student, batches in enumerate(pseudo_labelled):
            if batch := pseudo_labels.filter(pc.field("teacher") != student):
                batches.append(
                    _Examples(
                        _records_to_matrix(batch["record"]), batch["good"].to_numpy()
                    )
                )
        model = _fit_views(labelled, pseudo_labelled, origin_cols)
    return model


def with_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add the model's three scores and a `keep` flag to every row, replacing existing columns of those names.

    Null and blank texts score 0. A null origin is treated as its own category. `min_score` is inclusive.
    Duplicate rows are preserved and get the same scores, and an empty input gives an empty result. No shuffle is needed.
    """
    scored = with_struct_fields(
        docs, model.scores(col(text_col)), "content_score", "metadata_score", "score"
    )
    return scored.withColumn("keep", col("score") >= min_score)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Filter to the rows that `with_quality` flags as `keep`, preserving all input columns and duplicates."""
    return docs.filter(model.scores(col(text_col))["score"] >= min_score)
