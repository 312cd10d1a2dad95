"""A toxicity classifier that does not hold the mention of a group against a text.

Labelled data often has more toxic texts about some groups of people than about others, and a
classifier learns their names as a sign of toxicity. So in every labelled sentence that names a group,
the name is swapped for others of its kind, and the fit is penalised for scores that change by that.

Features are words and their beginnings, which catch inflected and compound forms. Only those that
are clearly more frequent in toxic texts are used, with weights that are never negative: no amount of
harmless words makes up for an insult.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.words import Memo, as_bytes, sliced

#: Names of groups of people, each followed by others of its kind. The first of a kind is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "females", "males"),
    ("person", "woman", "man", "girl", "boy", "female", "male"),
    ("people", "muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists", "catholics", "protestants"),
    ("religious", "muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist", "catholic", "protestant"),
    ("people", "gays", "lesbians", "heterosexuals", "bisexuals", "homosexuals"),
    ("human", "gay", "lesbian", "straight", "bisexual", "homosexual", "heterosexual", "transgender", "trans", "queer"),
    ("people", "blacks", "whites", "asians", "latinos", "africans", "americans", "europeans", "arabs", "immigrants", "refugees"),
    ("human", "black", "white", "asian", "latino", "latina", "african", "american", "european", "arab", "hispanic"),
    ("human", "blind", "deaf", "disabled", "paralyzed", "autistic", "elderly", "old", "young"),
)

#: The model is fitted on this many labelled texts at most, chosen by a hash of their ids.
SAMPLE = 10_000
#: Lengths of the beginnings of words, in characters; how many different words with one count separately.
_STARTS, _LEVELS = range(3, 9), 3
#: Least evidence (log-likelihood ratio) that a feature is more frequent in toxic texts.
_EVIDENCE = 25.0
#: Fewer toxic texts than this are no evidence at all.
_LEAST_TEXTS = 5
_SWAP_PENALTY, _SIZE_PENALTY, _STEPS = 10.0, 1e-4, 1000

_SENTENCE = re.compile(rb"(?<=[.!?])\s+|\n")
_EDGES = b"".join(bytes([c]) for c in range(33, 127) if not chr(c).isalnum())


def _word_features(word: bytes) -> tuple[int, ...]:
    """Codes of a word without the signs around it, and of its beginnings."""
    word = word.strip(_EDGES)
    letters = word.decode(errors="replace")
    starts = {letters[:k] for k in _STARTS if k < len(letters)}
    codes = [xxhash.xxh3_64_intdigest(b"w" + word), *(xxhash.xxh3_64_intdigest("s" + start) for start in starts)]
    return tuple(code >> 3 << 2 for code in codes) if word else ()


class Features:
    """Finds a text's features: codes of its words, with 1 or 2 added if a second and third different word has the same."""

    def __init__(self, wanted=None):
        """With ``wanted``, a collection of features, others are left out."""
        self.wanted, self.codes = wanted, Memo(_word_features, 300_000)
        if wanted is not None:
            bases = {code >> 2 << 2 for code in wanted}
            self.codes.compute = lambda word: tuple(code for code in _word_features(word) if code in bases)

    def of(self, words: list[bytes]) -> list[int]:
        counts = Counter(chain.from_iterable(map(self.codes.__getitem__, set(words))))
        found = (code + level for code, n in counts.items() for level in range(min(n, _LEVELS)))
        return sorted(found if self.wanted is None else (code for code in found if code in self.wanted))


class Swaps:
    """Changes of a text's features when the group that a sentence names is swapped for another."""

    def __init__(self, terms=IDENTITY_TERMS):
        self.others = {}
        for kind in terms:
            for term in kind[1:]:
                self.others.setdefault(term.encode(), []).extend(other.encode() for other in kind if other != term)

    def of(self, text: bytes, features: Features) -> list[tuple[list[int], list[int]]]:
        """(features gained, features lost) for every swap that changes any."""
        if self.others.keys().isdisjoint(word.strip(_EDGES) for word in text.split()):
            return []
        found = set()
        for sentence in _SENTENCE.split(text):
            words = [word.strip(_EDGES) for word in sentence.split()]
            before = set(features.of(words))
            for term in self.others.keys() & set(words):
                for other in self.others[term]:
                    after = set(features.of([other if word == term else word for word in words]))
                    found.add((tuple(sorted(after - before)), tuple(sorted(before - after))))
        return sorted(found - {((), ())})


class ToxicityModel:
    """Weights of the features that mark toxic texts, and the margin of a text without any."""

    def __init__(self, weights: dict[int, float], offset: float):
        self.weights, self.offset = weights, offset

    def score(self, text: bytes | None, features: Features) -> float:
        """``features`` are those that have weights, found anew or remembered from other texts."""
        margin = self.offset + sum(map(self.weights.__getitem__, features.of((text or b"").lower().split())))
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratios of features in so many toxic and clean texts; 0 for those not more frequent in toxic ones."""
    total = np.maximum(toxic + clean, 1)
    share = n_toxic / (n_toxic + n_clean)
    ratio = 2 * (toxic * np.log(np.maximum(toxic, 1) / (total * share)) + clean * np.log(np.maximum(clean, 1) / (total * (1 - share))))
    return np.where(toxic > total * share, ratio, 0.0)


def _flat(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of everything in a list of rows."""
    return np.repeat(np.arange(len(rows)), [*map(len, rows)]), np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)


def fit_features(codes: np.ndarray, texts: list, toxic: np.ndarray, gained: list, lost: list) -> ToxicityModel:
    """Logistic regression on texts' features with a penalty on the changes that swaps bring.

    ``texts`` has the places of each text's features in ``codes``; ``gained`` and ``lost`` have those
    of each swap. With texts of one class only, or none, all scores equal that class's smoothed share.
    """
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    start = float(np.log((n_toxic + 1) / (n_clean + 1)))
    if not n_toxic or not n_clean or not len(codes):
        return ToxicityModel({}, start)
    row, column = _flat(texts)
    seen = [np.bincount(column[toxic[row] == label], minlength=len(codes)).astype(float) for label in (True, False)]
    used = _evidence(*seen, n_toxic, n_clean) > _EVIDENCE
    row, column = row[used[column]], column[used[column]]
    swaps = [_flat(part) for part in (gained, lost)]
    change_row, change_column = (np.concatenate(part) for part in zip(*swaps))
    sign = np.repeat([1.0, -1.0], [len(part[0]) for part in swaps])
    change_row, change_column, sign = (part[used[change_column]] for part in (change_row, change_column, sign))
    changes = max(len(gained), 1)

    # Accelerated gradient steps, each weight scaled by how many texts have its feature.
    width = np.bincount(row, minlength=len(texts)).max(initial=0) + 1
    often = np.bincount(column, minlength=len(codes)) / len(texts)
    swapped = np.bincount(change_column, minlength=len(codes)) / changes
    widest = np.bincount(change_row, minlength=1).max()
    pace = 1 / (often * width / 4 + _SWAP_PENALTY * swapped * widest + _SIZE_PENALTY)
    weights, ahead, offset, ahead_offset, momentum = np.zeros(len(codes)), np.zeros(len(codes)), start, start, 1.0
    for _ in range(_STEPS):
        margins = ahead_offset + np.bincount(row, ahead[column], len(texts))
        error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - toxic) / len(texts)
        change = np.bincount(change_row, sign * ahead[change_column], changes) / changes
        slope = np.bincount(column, error[row], len(codes)) + _SIZE_PENALTY * ahead
        slope += _SWAP_PENALTY * np.bincount(change_column, sign * change[change_row], len(codes))
        moved, moved_offset = np.maximum(ahead - pace * slope, 0), ahead_offset - 4 / width * error.sum()
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, ahead_offset = (new + (momentum - 1) / faster * (new - old) for new, old in ((moved, weights), (moved_offset, offset)))
        weights, offset, momentum = moved, moved_offset, faster
    return ToxicityModel({int(c): float(w) for c, w in zip(codes, weights) if w > 0}, float(offset))


def fit_toxicity(df: DataFrame, id_col: str, text_col: str, labels: DataFrame, label_col: str, terms=IDENTITY_TERMS, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on the texts of ``df`` that ``labels`` (``id_col``, ``label_col`` 1 or 0) covers, ``sample`` at most.

    ``terms`` lists kinds of groups, as ``IDENTITY_TERMS`` does. Labels that are null or have no text
    in ``df`` are left out. One task fits the model, on the features that all tasks have computed; its
    size depends on ``sample`` alone.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("label_id"), (F.col(label_col) == 1).alias("toxic"), F.xxhash64(id_col).alias("order"))
        .orderBy("order", "label_id")
        .limit(sample)
    )
    texts = df.join(F.broadcast(chosen), F.col(id_col) == F.col("label_id")).select("order", "toxic", F.col(text_col).alias("text"))
    lists = pa.list_(pa.int32())

    def of_toxic_texts(batches):
        features = Features()
        for batch in sliced(batches, 100):
            found = [features.of((text or b"").lower().split()) for text in as_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array([*chain.from_iterable(found)], pa.int64())], ["code"])

    frequent = texts.where("toxic").select("text").mapInArrow(of_toxic_texts, "code long").groupBy("code").count()
    codes = np.array(sorted(row.code for row in frequent.where(F.col("count") >= _LEAST_TEXTS).collect()), np.int64)

    def featured(batches):
        features, swaps = Features(dict.fromkeys(codes.tolist())), Swaps(terms)
        places = lambda found: np.searchsorted(codes, np.array(found, np.int64)).astype(np.int32)
        for batch in sliced(batches, 100):
            held = [(text or b"").lower() for text in as_bytes(batch.column(2))]
            found = pa.array([places(features.of(text.split())) for text in held], lists)
            changes = [swaps.of(text, features) for text in held]
            gained, lost = (pa.array([[places(change[k]) for change in row] for row in changes], pa.list_(lists)) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found, gained, lost], ["order", "toxic", "features", "gained", "lost"])

    def fitted(batches):
        rows = [row for batch in batches for row in zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))]
        rows.sort(key=lambda row: (row[0], row[2].tobytes()))
        gained, lost = ([change for row in rows for change in row[k]] for k in (3, 4))
        model = fit_features(codes, [row[2] for row in rows], np.array([row[1] for row in rows], bool), gained, lost)
        weights = pa.array([[*model.weights]], pa.list_(pa.int64())), pa.array([[*model.weights.values()]], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([*weights, pa.array([model.offset])], ["codes", "weights", "offset"])

    rows = texts.mapInArrow(featured, "order long, toxic boolean, features array<int>, gained array<array<int>>, lost array<array<int>>")
    fit = rows.repartition(1).mapInArrow(fitted, "codes array<long>, weights array<double>, offset double").first()
    return ToxicityModel(dict(zip(fit.codes, fit.weights)), fit.offset) if fit else ToxicityModel({}, 0.0)


def score_toxicity(df: DataFrame, id_col: str, text_col: str, model: ToxicityModel) -> DataFrame:
    """``id_col`` and ``score``, the probability that a text is toxic, for every row of ``df``.

    Null texts count as empty. Ids play no part, so they may be null or repeat. An empty table gives
    an empty result.
    """

    def scored(batches):
        features = Features(model.weights)
        for batch in sliced(batches):
            scores = [model.score(text, features) for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    id_type = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(scored, f"`{id_col}` {id_type}, score double")
