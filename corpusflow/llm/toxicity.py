"""Toxicity by a string-kernel support vector machine.

Two words are alike by the subsequences of three characters they share, each
counted less the more characters it skips, so that ``id*iot`` and ``iddiot``
stay close to ``idiot``. The kernel is approximated from its values at a set of
landmark words (Nyström), a linear machine is fitted on words of labelled
sentences, and its weights are folded back into one weight per subsequence.
Scoring a word then takes a few table lookups. A text is as toxic as its most
toxic word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import short_batches, text_or_empty
from corpusflow.llm.linear import fit_logistic, fit_svm, sigmoid
from corpusflow.session import cut_lineage

# Offsets of the second and third character of a subsequence, and the factor
# for each character it skips.
OFFSETS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
DECAY = 0.6
FEATURE_BITS = 20

LANDMARKS = 300
# Landmarks and training words that each further fit adds.
MORE_LANDMARKS = 60
MORE_WORDS = 1_500
# Labelled documents of each class that are read for training, at most.
TOXIC_DOCS = 6_000
CLEAN_DOCS = 12_000
# Distinct words of either class that the machine is fitted on, at most.
TRAINING_WORDS = 6_000
ROUNDS = 5
RIDGE = 0.1
TOXIC_FROM = 0.7

_EDGES = ".,;:!?\"'()[]{}«»…“”„"
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
# Single characters set apart by single spaces.
_SPACED_OUT = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")
# Words whose values a task remembers, and texts that it scores together.
_REMEMBERED = 150_000
_TOGETHER = 200
# Value on the clean side of the margin.
CLEAN = -1.0


def _subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """``(word number, feature, weight)`` of all subsequences, by offsets; word
    numbers ascend. Marks at both ends make beginnings and ends count."""
    text = "".join(f"\x02{w}\x03" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    for second, third in OFFSETS:
        n = len(codes) - third
        inside = owner[:n] == owner[third:]
        mixed = (codes[:n] << np.uint64(42)) ^ (codes[second : second + n] << np.uint64(21))
        mixed = (mixed ^ codes[third:])[inside] * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        feature = (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        yield owner[:n][inside], feature, DECAY ** (third - 2)


def _norms(words: list[str]) -> np.ndarray:
    """Length of each word's feature vector."""
    squares = np.zeros(len(words))
    for owner, _, weight in _subsequences(words):
        squares += weight**2 * np.bincount(owner, minlength=len(words))
    return np.sqrt(np.maximum(squares, 1e-12))


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised subsequence kernel of every word with every landmark."""
    held = np.unique(np.concatenate([f for _, f, _ in _subsequences(landmarks)]))
    table = np.zeros((len(held) + 1, len(landmarks)), np.float32)
    for owner, feature, weight in _subsequences(landmarks):
        np.add.at(table, (np.searchsorted(held, feature), owner), weight)
    table /= _norms(landmarks)
    values = np.zeros((len(words), len(landmarks)), np.float32)
    for start in range(0, len(words), 2_000):
        part = words[start : start + 2_000]
        for owner, feature, weight in _subsequences(part):
            at = np.minimum(np.searchsorted(held, feature), len(held) - 1)
            shared = held[at] == feature
            if shared.any():
                owned = owner[shared]
                first = np.flatnonzero(np.diff(owned, prepend=-1))
                values[start + owned[first]] += weight * np.add.reduceat(table[at[shared]], first)
    return values / _norms(words)[:, None]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by subsequence feature, the machine's intercept, and the slope and
    intercept that turn a text's highest word value into a probability."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    calibration: tuple[float, float]


class _WordValues:
    """Values of words under a model; remembers the words of earlier texts."""

    def __init__(self, model: ToxicityModel):
        self._table = np.zeros(1 << FEATURE_BITS, np.float32)
        self._table[model.features] = model.weights
        self._intercept = model.intercept
        self._known: dict[str, float] = {}

    def of(self, words: list[str]) -> np.ndarray:
        """One value per word; a word without letters is clean."""
        values = np.zeros(len(words))
        for owner, feature, weight in _subsequences(words):
            values += weight * np.bincount(owner, self._table[feature], len(words))
        values = values / _norms(words) + self._intercept
        return np.where([word != "" for word in words], values, CLEAN)

    def highest(self, texts: list[str]) -> np.ndarray:
        """The highest value of each text's words; that of a clean word without words."""
        found = [text_words(text) for text in texts]
        new = list(set().union(*found) - self._known.keys())
        if len(new) + len(self._known) > _REMEMBERED:
            self._known.clear()
            new = list(set().union(*found))
        for start in range(0, len(new), 50_000):
            part = new[start : start + 50_000]
            self._known.update(zip(part, self.of([w.strip(_EDGES) for w in part]).tolist()))
        known = self._known
        return np.array([max((known[w] for w in words), default=CLEAN) for words in found])

    def each(self, texts: pd.Series) -> np.ndarray:
        """``highest`` over many texts, a few at a time."""
        parts = [texts.iloc[k : k + _TOGETHER] for k in range(0, len(texts), _TOGETHER)]
        return np.concatenate([np.empty(0), *(self.highest(list(part)) for part in parts)])


def text_words(text: str) -> set[str]:
    """Distinct lower-case words of a text, and its spaced-out words joined."""
    text = text.lower()
    words = set(text.split())
    words.update("".join(run.split()) for run in _SPACED_OUT.findall(text))
    return words


def _gapped(word: str) -> list[str]:
    """The word with a foreign character inserted at its middle and at every place."""
    half = len(word) // 2
    return [f"{word[:half]}*{word[half:]}", ".".join(word)] if len(word) > 3 else []


def _labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, toxic)`` of the documents read for training, chosen by a hash of
    the id: at most ``TOXIC_DOCS`` toxic and ``CLEAN_DOCS`` clean ones."""
    chosen = [
        labels.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id")).limit(most)
        for toxic, most in ((0, CLEAN_DOCS), (1, TOXIC_DOCS))
    ]
    picked = chosen[0].unionByName(chosen[1]).select(
        F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int")
    )
    return cut_lineage(
        docs.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id")).select(
            text_or_empty(F.col("text")).alias("text"), "toxic"
        )
    )


def _sentence_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and clean sentences hold each word, counted over a few texts
    at a time; a sentence has its document's label."""
    for batch in batches:
        for start in range(0, len(batch), _TOGETHER):
            part = batch.iloc[start : start + _TOGETHER]
            counts = Counter(
                (word.strip(_EDGES), toxic)
                for text, toxic in zip(part["text"], part["toxic"])
                for sentence in _SENTENCE_END.split(text)
                for word in text_words(sentence)
            )
            rows = [(w, n if toxic else 0, 0 if toxic else n) for (w, toxic), n in counts.items()]
            yield pd.DataFrame(rows, columns=["word", "toxic", "clean"])


def _first_words(words: DataFrame, order: Column, n: int) -> dict[str, int]:
    """The first ``n`` words with the number of their toxic sentences."""
    rows = words.orderBy(order, "word").limit(n).select("word", "toxic").collect()
    return {row["word"]: row["toxic"] for row in rows}


def _folded(landmarks: list[str], shares: np.ndarray, intercept: float) -> ToxicityModel:
    """A model whose value of a word is ``intercept`` plus its kernel values with the
    landmarks times ``shares``: both are linear in the word's subsequences."""
    shares = shares / _norms(landmarks)
    table = np.zeros(1 << FEATURE_BITS)
    for owner, feature, factor in _subsequences(landmarks):
        np.add.at(table, feature, factor * shares[owner])
    held = np.flatnonzero(table)
    return ToxicityModel(held, table[held].astype(np.float32), intercept, (1.0, 0.0))


def _fit_words(
    suspect: dict[str, int], clean: list[str], mistaken: Callable[[ToxicityModel], list[str]]
) -> ToxicityModel:
    """The machine fitted on words, with its weights folded into features.

    ``suspect`` has the number of toxic sentences of each word, which is its
    weight. After each fit, suspect words that it takes for clean are left out
    (they were in toxic sentences by chance), and the clean words that it takes
    for toxic, as told by ``mistaken``, join the training words.
    """
    half = LANDMARKS // 2
    kept, seen = list(suspect), np.array(list(suspect.values()), float)
    landmarks = sorted({*kept[:half], *clean[:: max(1, len(clean) // half)][:half]})
    for left in reversed(range(ROUNDS)):
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(float))
        used = values > 1e-4 * values.max()
        whiten = vectors[:, used] / np.sqrt(values[used])
        told = kernel(kept, landmarks) @ whiten
        x = np.concatenate([told, kernel(clean, landmarks) @ whiten])
        y = np.repeat([1, 0], [len(kept), len(clean)])
        weight = np.where(y == 1, len(clean) / seen.sum(), 1.0)
        weight[: len(kept)] *= seen
        w = fit_svm(x, y, weight, RIDGE)
        model = _folded(landmarks, whiten @ w[:-1], float(w[-1]))
        toxic = told @ w[:-1] + w[-1] > 0
        if toxic.any():
            kept, seen = [word for word, t in zip(kept, toxic) if t], seen[toxic]
        if left == ROUNDS // 2:
            forms = [(form, n) for word, n in zip(kept, seen) for form in _gapped(word)]
            kept += [form for form, _ in forms]
            seen = np.concatenate([seen, [n / 2 for _, n in forms]])
        hard = sorted(set(mistaken(model)) - set(clean))
        clean = clean + hard
        landmarks = sorted({*landmarks, *hard[:: max(1, len(hard) // MORE_LANDMARKS)][:MORE_LANDMARKS]})
    return model


def _word_value(model: ToxicityModel) -> Column:
    """Value of the column ``word`` under ``model``."""

    @F.pandas_udf("double")
    def value(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        values = _WordValues(model)
        for words in batches:
            yield pd.Series(values.of(list(words)))

    return value("word")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from the documents named in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    ``docs`` has ``doc_id`` and ``text``. Bounded numbers of documents of either
    class are read. None if there is no word to tell the classes apart.
    """
    sample = _labelled_sample(short_batches(docs).select("doc_id", "text"), labels)
    words = cut_lineage(
        sample.mapInPandas(_sentence_words, "word string, toxic bigint, clean bigint")
        .filter("word != ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    clean = words.filter("clean > 0")
    suspect = _first_words(words.filter("clean = 0 AND toxic > 1"), F.desc("toxic"), TRAINING_WORDS)
    common = _first_words(clean, F.desc("clean"), TRAINING_WORDS // 2)
    drawn = _first_words(clean, F.xxhash64("word"), TRAINING_WORDS // 2)
    if not suspect or not common:
        return None
    model = _fit_words(
        suspect,
        sorted({*common, *drawn}),
        lambda fitted: list(_first_words(clean, F.desc(_word_value(fitted)), MORE_WORDS)),
    )

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = _WordValues(model)
        for batch in batches:
            yield pd.DataFrame({"value": values.each(batch["text"]), "toxic": batch["toxic"]})

    seen = sample.mapInPandas(highest, "value double, toxic int").toPandas()
    slope, offset = fit_logistic(seen[["value"]].to_numpy(), seen["toxic"].to_numpy(), ridge=0.01)
    return ToxicityModel(model.features, model.weights, model.intercept, (float(slope), float(offset)))


def toxicity_score(model: ToxicityModel | None, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic.

    Reads whole texts. Null and empty texts score like a text of clean words;
    without a model every text scores 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        values = _WordValues(model)
        slope, offset = model.calibration
        for texts in batches:
            yield pd.Series(sigmoid(slope * values.each(texts) + offset))

    return score(text_or_empty(text))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score ``TOXIC_FROM`` or more.

    Repeated rows share their fate, other columns pass through whatever their names, and
    an empty table gives an empty result.
    """
    model = fit_toxicity(docs, labels)
    return docs.filter(toxicity_score(model, F.col("text")) < TOXIC_FROM)
