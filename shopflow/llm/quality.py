"""Text quality from compression: is a text closer to good or to bad examples?

Two zstandard dictionaries are trained, one on texts labelled good and one on texts labelled
bad.  A text is compressed with each, in windows so that the dictionary and not the text's own
past carries the comparison; the normalised difference of the compressed sizes says which
examples it resembles.  A logistic curve fitted on labelled texts that no dictionary has seen
turns the difference, together with how far the text compresses at all, into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from shopflow.llm.batches import by_pieces
from shopflow.llm.samples import sampled_texts

WINDOW = 1024


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text and the weights of the calibration curve."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for each whole text."""
        return _curve(np.array(self.weights), _features(texts, self.bad, self.good))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _windows(text: str | None) -> list[bytes]:
    raw = (text or "").encode("utf-8", "replace")
    return [raw[i:i + WINDOW] for i in range(0, len(raw), WINDOW)]


def _features(texts: list[str | None], bad: bytes, good: bytes) -> np.ndarray:
    """A constant, the normalised size difference, and how far the text compresses.

    An empty text differs in nothing: its features are those of an average text's middle.
    """
    as_bad, as_good = _compressor(bad), _compressor(good)
    out = np.zeros((len(texts), 5))
    out[:, 0] = 1
    for row, text in zip(out, texts):
        windows = _windows(text)
        if windows:
            b = sum(len(as_bad.compress(w)) for w in windows)
            g = sum(len(as_good.compress(w)) for w in windows)
            rate = np.log((b + g) / (2 * sum(map(len, windows)) + 32)) + 0.9
            row[1:] = 10 * (b - g) / (b + g), rate, rate * rate, min(0.0, rate + 0.6)
    return out


def _curve(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _fit(features: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """Logistic regression by Newton's method, each class weighted by its share of the labels."""
    each = np.where(good == 1, share / max(1, (good == 1).sum()), (1 - share) / max(1, (good == 0).sum()))
    each *= len(good)
    weights, ridge = np.zeros(features.shape[1]), np.diag([1e-3] + [0.1] * (features.shape[1] - 1))
    for _ in range(50):
        p = _curve(weights, features)
        slope = features.T @ (each * (p - good)) + ridge @ weights
        bend = (features.T * (each * p * (1 - p))) @ features + ridge
        step = np.linalg.solve(bend, slope)
        weights -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return weights


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          per_class: int = 1500, longest: int = 50_000, dictionary_bytes: int = 16_384) -> QualityModel:
    """Fit a model on a bounded sample of labelled documents.

    ``labels(id_col, label)`` says 1 for good and 0 for bad; other labels take no part.  Of each class up to
    ``per_class`` texts of at most ``longest`` characters are taken.  Half train the dictionaries, half the
    curve; the classes keep their share of all labels.  With no labels, or labels of one class only,
    every score is the share of good labels (0.5 with none).
    """
    labels = labels.where(F.col("label").isin(0, 1))
    counts = {r[0]: r[1] for r in labels.groupBy("label").count().collect()}
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    sample = sampled_texts(docs, labels, per_class, longest, id_col, text_col)
    fit_on, dictionaries = [], {}
    for value in (0, 1):
        texts = [text for text, label in sample if label == value]
        fit_on += [(t, value) for t in texts[1::2]]
        windows = [w for t in texts[0::2] for w in _windows(t)]
        try:
            dictionaries[value] = zstandard.train_dictionary(dictionary_bytes, windows).as_bytes()
        except (zstandard.ZstdError, ValueError):
            dictionaries[value] = b""  # too few examples for a dictionary
    if len({value for _, value in fit_on}) < 2:
        return QualityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0, 0.0))
    features = _features([t for t, _ in fit_on], dictionaries[0], dictionaries[1])
    weights = _fit(features, np.array([v for _, v in fit_on], float), share)
    return QualityModel(dictionaries[0], dictionaries[1], tuple(map(float, weights)))


def score(text: str | Column, model: QualityModel) -> Column:
    """Column with the quality of each whole text, from 0 to 1; null counts as empty."""
    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return by_pieces(texts, pa.float64(), lambda piece: pa.array(model.scores(piece.to_pylist()), pa.float64()))
    return quality(text)
