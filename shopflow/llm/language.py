"""Language identification in two steps: the family first, then the language within it.

Texts are profiles of hashed three-byte groups of their letters.  Languages whose mean profiles are
most alike form a family.  Linear support vector machines, one per family, choose the family;
within it one machine for every pair of languages votes.  A machine's answer is a sum of one weight
per byte group, so whole texts are judged at the cost of a table lookup per byte.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shopflow.llm.batches import by_pieces
from shopflow.llm.samples import sampled_texts
from shopflow.llm.words import utf8

UNKNOWN = "und"
_BITS = 13
_LETTER = np.zeros(256, np.uint32)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[0x61:0x7B] = _LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_GUESS = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def _groups(raw: np.ndarray) -> np.ndarray:
    """A slot for the three bytes up to each byte; what is no letter is a space.

    The first two slots of a text hold bytes from before it and are left out of its profile."""
    letters = np.concatenate([np.zeros(2, np.uint32), _LETTER[raw]])
    code = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)


def _profile(text: str) -> np.ndarray:
    slots = _groups(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))[2:]
    return np.bincount(slots, minlength=1 << _BITS) / max(1, len(slots))


def _machine(x: np.ndarray, positive: np.ndarray, steps: int = 300, ridge: float = 1e-3) -> np.ndarray:
    """Linear support vector machine (squared hinge loss, classes balanced), the constant last."""
    y = np.where(positive, 1.0, -1.0)
    each = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    weights = ahead = np.zeros(x.shape[1])
    rate = 1 / (2 * (each * (x * x).sum(axis=1)).sum() + ridge)
    for step in range(steps):  # accelerated gradient descent
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ridge * ahead - 2 * x.T @ (each * y * slack))
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """``families`` of languages; ``weights`` has a column per family, then one per pair of languages
    of each family in order, and a last row of constants."""

    families: tuple[tuple[str, ...], ...]
    weights: np.ndarray

    def guess(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and certainty (0 to 1) of each whole text."""
        raw, bounds = utf8(texts)
        total = np.zeros((len(texts), self.weights.shape[1]))
        slots, first = _groups(raw), np.minimum(bounds[:-1] + 2, bounds[1:])
        for column in range(self.weights.shape[1]):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[:-1, column][slots])])
            total[:, column] = sums[bounds[1:]] - sums[first]
        total = total / np.maximum(1, bounds[1:] - first)[:, None] + self.weights[-1]
        ascii_letters = np.concatenate([[0], np.cumsum((_LETTER[raw] > 0) & (raw < 0x80))])
        known = ascii_letters[bounds[1:]] > ascii_letters[bounds[:-1]]
        for i in np.flatnonzero(~known):
            known[i] = any(map(str.isalpha, texts[i].as_py() or ""))
        family = total[:, :len(self.families)].argmax(axis=1) if self.families else np.zeros(len(texts), int)
        sure = 1 / (1 + np.exp(-np.clip(2 * total[:, :len(self.families)], -30, 30)))
        names, scores, low = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), len(self.families)
        for number, languages in enumerate(self.families):
            pairs = list(combinations(range(len(languages)), 2))
            rows = np.flatnonzero(known & (family == number))
            votes, margin = np.zeros((len(rows), len(languages))), np.zeros((len(rows), len(languages)))
            for column, (a, b) in enumerate(pairs, low):
                won = total[rows, column]
                votes[:, a] += won >= 0
                votes[:, b] += won < 0
                margin[:, a] += won
                margin[:, b] -= won
            low += len(pairs)
            best = (votes + 1e-3 * np.tanh(margin)).argmax(axis=1)
            inner = margin[np.arange(len(rows)), best] / max(1, len(languages) - 1)
            names[rows] = np.array(languages, object)[best]
            scores[rows] = (sure[rows, number] if len(self.families) > 1 else 1.0) * (
                1 / (1 + np.exp(-np.clip(2 * inner, -30, 30))) if pairs else 1.0)
        return names.tolist(), scores


def _families(means: dict[str, np.ndarray]) -> list[tuple[str, ...]]:
    """Join the two most alike groups of languages until about the square root of their number is left."""
    groups = [(name,) for name in sorted(means)]
    unit = {k: v / max(1e-12, np.linalg.norm(v)) for k, v in means.items()}
    alike = lambda a, b: np.mean([unit[x] @ unit[y] for x in a for y in b])
    while len(groups) > max(1, round(len(means) ** 0.5)):
        a, b = max(combinations(groups, 2), key=lambda p: alike(*p))
        groups = [g for g in groups if g not in (a, b)] + [tuple(sorted(a + b))]
    return sorted(groups)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = 250, longest: int = 50_000) -> LanguageModel:
    """Fit a model on a bounded sample: of each language up to ``per_language`` texts of at most ``longest``
    characters.  Null texts and languages take no part.  Without any labelled text every text is of
    unknown language.
    """
    sample = sampled_texts(docs, docs.withColumn("label", F.col(lang_col)), per_language, longest, id_col, text_col)
    if not sample:
        return LanguageModel((), np.zeros(((1 << _BITS) + 1, 0)))
    profiles, names = [_profile(text) for text, _ in sample], [name for _, name in sample]
    languages = sorted(set(names))
    x, names = np.array(profiles), np.array(names)
    families = _families({n: x[names == n].mean(axis=0) for n in languages})
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5)
    x = np.hstack([x * scale, np.ones((len(x), 1))])
    machines = [_machine(x, np.isin(names, family)) for family in families]
    for family in families:
        for a, b in combinations(family, 2):
            rows_of = np.isin(names, (a, b))
            machines.append(_machine(x[rows_of], names[rows_of] == a))
    weights = np.stack(machines, 1)
    weights[:-1] *= scale[:, None]
    return LanguageModel(tuple(families), weights)


def identify(text: str | Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for each whole text; ``und`` with score 0 if it has no letter."""
    @F.arrow_udf("struct<lang: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        def piece(part: pa.Array) -> pa.Array:
            names, scores = model.guess(part)
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], fields=list(_GUESS))
        return by_pieces(texts, _GUESS, piece)
    return language(text)
