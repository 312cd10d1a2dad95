"""A text quality classifier: naive Bayes support vectors.

Features say which n-grams a text has, not how often. Each is scaled by the log ratio of its
frequency in good and bad training texts, and a linear model with hinge loss is fitted on them by
dual coordinate descent. The n-grams are of word shapes, so that the model judges how a text is
written (case, punctuation, repetition), in any language, and not what it is about.
"""

from __future__ import annotations

import re
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.words import as_bytes, coded, ngrams, sliced, word_codes

#: The model is fitted on this many labelled texts at most, chosen by a hash of their ids.
SAMPLE = 10_000
FEATURES = 1 << 18
_LONGEST, _PASSES, _PENALTY, _HELD_BACK = 3, 10, 1.0, 5
#: Shapes whose codes a Python worker remembers.
_REMEMBERED = 100_000

_SMALL, _CAPITALS, _DIGITS = bytes([*range(97, 123), *range(128, 256)]), bytes(range(65, 91)), bytes(range(48, 58))
_KINDS = bytes.maketrans(_SMALL + _CAPITALS + _DIGITS, b"a" * len(_SMALL) + b"A" * len(_CAPITALS) + b"0" * len(_DIGITS))
_REPEATED = re.compile(rb"(?<=a)a+|(?<=A)A+|(?<=0)0+")


def _shapes(text: bytes) -> list[bytes]:
    """The words of a text with each run of small letters, capitals or digits written as one a, A or 0."""
    return _REPEATED.sub(b"", text.translate(_KINDS)).split()


class TextFeatures:
    """The numbers of the features that a text has."""

    def __init__(self):
        self.codes = word_codes(_REMEMBERED)

    def of(self, text: bytes | None) -> np.ndarray:
        """Sorted; the empty text has the feature 0 alone, and all texts have it."""
        words = (text or b"").split()
        shapes = coded(_shapes(text or b""), self.codes)
        shapes[1:] += np.fromiter(map(eq, words[1:], words), bool)  # the word before is repeated
        found = [ngrams(shapes, n) % np.uint64(FEATURES) for n in range(1, _LONGEST + 1)]
        return np.unique(np.concatenate([np.zeros(1, np.uint64), *found])).astype(np.int32)


class QualityModel:
    """Feature weights and how to turn their sum into a probability."""

    def __init__(self, weights: np.ndarray, slope: float, offset: float):
        self.weights, self.slope, self.offset = weights, slope, offset

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / np.sqrt(len(features))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def _log_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, FEATURES))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def _hinge_weights(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Dual coordinate descent: each step solves for one text's share in the weights, kept within 0 and the penalty."""
    signs, order = np.where(good, 1.0, -1.0), np.random.default_rng(0)
    scaled = [ratios[row] / np.sqrt(len(row)) for row in rows]
    squares = [max(float(v @ v), 1e-9) for v in scaled]
    weights, shares = np.zeros(FEATURES), np.zeros(len(rows))
    for _ in range(_PASSES):
        for i in order.permutation(len(rows)):
            gap = 1 - signs[i] * float(weights[rows[i]] @ scaled[i])
            share = min(max(shares[i] + gap / squares[i], 0.0), _PENALTY)
            weights[rows[i]] += (share - shares[i]) * signs[i] * scaled[i]
            shares[i] = share
    return weights * ratios


def _calibration(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins of texts that were held back."""
    wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, fit = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curvature, inputs.T @ (p - wanted)), -5, 5)
    return float(fit[0]), float(fit[1])


def fit_features(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on texts' features. With texts of one class only, or none, all scores equal that class's smoothed share."""
    back = np.arange(len(rows)) % _HELD_BACK == 0
    if min(good[back].sum(), (~good[back]).sum(), good[~back].sum(), (~good[~back]).sum()) == 0:
        return QualityModel(np.zeros(FEATURES), 0.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1))))
    fitted = [row for row, out in zip(rows, back) if not out]
    weights = _hinge_weights(fitted, good[~back], _log_ratios(fitted, good[~back]))
    model = QualityModel(weights, 1.0, 0.0)
    margins = np.array([weights[row].sum() / np.sqrt(len(row)) for row, out in zip(rows, back) if out])
    model.slope, model.offset = _calibration(margins, good[back])
    return model


def fit_quality(df: DataFrame, id_col: str, text_col: str, labels: DataFrame, label_col: str, sample: int = SAMPLE) -> QualityModel:
    """Fit on the texts of ``df`` that ``labels`` (``id_col``, ``label_col`` 1 or 0) covers, ``sample`` at most.

    Labels that are null or have no text in ``df`` are left out. One task fits the model, on the
    features that all tasks have computed; its size depends on ``sample`` alone.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("label_id"), (F.col(label_col) == 1).alias("good"), F.xxhash64(id_col).alias("order"))
        .orderBy("order", "label_id")
        .limit(sample)
    )
    texts = df.join(F.broadcast(chosen), F.col(id_col) == F.col("label_id")).select("order", "good", F.col(text_col).alias("text"))

    def featured(batches):
        features = TextFeatures()
        for batch in sliced(batches):
            rows = [features.of(text) for text in as_bytes(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.list_(pa.int32()))], ["order", "good", "features"])

    def fitted(batches):
        held = [row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in (0, 1)), batch.column(2).to_numpy(zero_copy_only=False))]
        held.sort(key=lambda row: (row[0], row[2].tobytes()))
        model = fit_features([row[2] for row in held], np.array([row[1] for row in held], bool))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.astype(np.float32).tobytes()]), pa.array([model.slope]), pa.array([model.offset])], ["weights", "slope", "offset"]
        )

    rows = texts.mapInArrow(featured, "order long, good boolean, features array<int>")
    fit = rows.repartition(1).mapInArrow(fitted, "weights binary, slope double, offset double").first()
    if fit is None:
        return fit_features([], np.zeros(0, bool))
    return QualityModel(np.frombuffer(bytes(fit.weights), np.float32), fit.slope, fit.offset)


def good_texts(df: DataFrame, text_col: str, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``df`` whose texts score ``least`` or more, each judged by itself, whatever its id."""

    def judged(batches):
        features = TextFeatures()
        for batch in sliced(batches):
            texts = as_bytes(batch.column(text_col))
            yield batch.filter(pa.array([model.score(features.of(text)) >= least for text in texts], pa.bool_()))

    return df.mapInArrow(judged, df.schema)


def score_quality(df: DataFrame, id_col: str, text_col: str, model: QualityModel) -> DataFrame:
    """``id_col`` and ``score``, the probability that a text is good, for every row of ``df``.

    Null texts count as empty. Ids play no part, so they may be null or repeat. An empty table
    gives an empty result.
    """

    def scored(batches):
        features = TextFeatures()
        for batch in sliced(batches):
            scores = [model.score(features.of(text)) for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    id_type = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(scored, f"`{id_col}` {id_type}, score double")
