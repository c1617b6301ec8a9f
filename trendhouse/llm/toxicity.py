"""Toxicity scores from a cumulative-link ordinal regression over words.

The model has one weight a feature and one threshold between each two
neighbouring severity grades: P(grade > k) = sigmoid(score - threshold_k), where
score sums the weights of a text's distinct words. All thresholds share the
weights. The expected severity is the sum of those chances, from 0 to the
highest grade.

Features of a word are the word itself and its first three, four and five
letters, which also catch inflected and compounded forms. A missing or empty
text has no words and gets the score 0, the same as a text of unknown words.
Texts of any length are read whole.

If no feature tells toxic texts from clean ones, the model knows nothing: every
text gets the severity 0, so none is dropped. That is so without labels, with
labels that match no document, and with fewer than a few dozen labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, free_name
from .words import Memo, lay_out, runs, words_of

#: Labelled rows of each class that a model is fitted on at most.
SAMPLE = 4000
#: Features point to toxicity if they are so many times as frequent in toxic texts as in clean ones.
TELLING = 10
#: Expected severity from which a text counts as toxic.
TOXIC_FROM = 0.3


class SeverityModel(NamedTuple):
    weights: dict[str, float]
    thresholds: list[float]

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade for each score."""
        return sum((_sigmoid(scores - t) for t in self.thresholds), np.zeros(len(scores)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in (3, 4, 5) if len(word) > n)]


def feature_table(words: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All (word, feature) pairs of :func:`word_features` by word, and the features that the second numbers stand for."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    owners = [np.flatnonzero(lengths > n) for n in (0, 3, 4, 5)]
    names = [words.take(pa.array(owners[0]))] + [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words.take(pa.array(own)), 0, n), "-", "")
        for own, n in zip(owners[1:], (3, 4, 5))]
    coded = pa.concat_arrays(names).dictionary_encode()
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return owner[order], coded.indices.to_numpy()[order], coded.dictionary


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(text, word) pairs without repeats, and the words that the second numbers stand for."""
    words = words_of(pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{M}]+"))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    pairs = np.unique(owner << 32 | words.codes)
    return pairs >> 32, pairs & 0xFFFFFFFF, words.distinct


def fit_severity(texts: pa.Array, toxic: np.ndarray, grades: np.ndarray | None = None, levels: int = 3,
                 steps: int = 300, least_evidence: float = 30.0) -> SeverityModel:
    """Fit the model on labelled texts.

    Without ``grades`` (0 for clean, then up to ``levels``), toxic texts are
    graded by how many of their features point to toxicity, in equal parts.
    Features with a chi-squared statistic under ``least_evidence`` are left out.
    """
    owner, word, distinct = distinct_words(texts)
    of_word, feature, features = feature_table(distinct)

    toxic = np.asarray(toxic, bool)
    n, bad = len(toxic), toxic.sum()
    seen = np.bincount(feature, weights=np.bincount(word, minlength=len(distinct))[of_word], minlength=len(features))
    hits = np.bincount(feature, weights=np.bincount(word[toxic[owner]], minlength=len(distinct))[of_word], minlength=len(features))
    expected = seen * bad / max(n, 1)
    evidence = (hits - expected) ** 2 / np.maximum(expected * (1 - bad / max(n, 1)), 1e-9)
    chosen = np.flatnonzero((evidence >= least_evidence) & (seen >= 3))
    if not len(chosen):
        return SeverityModel({}, [])
    names = features.take(pa.array(chosen)).to_pylist()
    place = np.full(len(features), -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[feature] >= 0  # from here on, only what is left of each word's features
    of_word, feature = of_word[kept], place[feature[kept]]
    count = np.bincount(of_word, minlength=len(distinct))
    starts, count = (np.cumsum(count) - count)[word], count[word]
    owner, feature = np.repeat(owner, count), lay_out(feature, starts, count)
    if grades is None:
        telling = (hits * (n - bad) > TELLING * (seen - hits) * bad)[chosen]
        amount = np.bincount(owner, weights=telling[feature], minlength=n)
        cuts = np.quantile(amount[toxic], np.arange(1, levels) / levels) if bad else []
        grades = np.where(toxic, 1 + np.searchsorted(cuts, amount, side="left"), 0)
    grades = np.asarray(grades)
    levels = max(int(grades.max(initial=1)), 1)

    weights = np.zeros(len(chosen))
    first, gaps = 0.0, np.zeros(levels - 1)  # threshold k is first plus the first k gaps' exponentials
    mean, square = np.zeros((2, len(chosen) + levels))
    for step in range(1, steps + 1):
        thresholds = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        score = np.bincount(owner, weights=weights[feature], minlength=n)
        above, below = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        chance = np.maximum(above - below, 1e-12)
        by_score = 1 - above - below
        by_edge = (np.bincount(grades, weights=-above * (1 - above) / chance, minlength=levels + 1)[:levels]
                   + np.bincount(grades, weights=below * (1 - below) / chance, minlength=levels + 1)[1:])
        slope = np.concatenate([np.bincount(feature, weights=by_score[owner], minlength=len(chosen)) + 0.1 * weights,
                                [by_edge.sum()], np.exp(gaps) * np.cumsum(by_edge[::-1])[::-1][1:]]) / max(n, 1)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights -= move[:len(chosen)]
        first -= move[len(chosen)]
        gaps -= move[len(chosen) + 1:]
    thresholds = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
    return SeverityModel(dict(zip(names, weights.tolist())), thresholds.tolist())


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Fit on up to ``sample`` toxic and ``sample`` clean rows of ``labels`` (doc_id, toxic), picked by a hash of their ids.

    At most that many texts reach the driver. Labels that are missing or have no document are passed over.
    """
    picked = [labels.where((F.col("toxic") == value) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for value in (1, 0)]
    words = F.array_join(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")), " ").alias("text")
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
            .select("doc_id", words, "toxic").toArrow().sort_by("doc_id"))
    return fit_severity(rows["text"].combine_chunks(), rows["toxic"].to_numpy() == 1)


def severity(model: SeverityModel, text: Column | str) -> Column:
    """The expected severity of a text column."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get = model.weights.get
        memo = Memo(lambda words: [sum(get(f, 0.0) for f in word_features(word)) for word in words])
        for texts in batches:
            parts = [np.empty(0)]
            for part in runs(texts):
                owner, word, distinct = distinct_words(texts[part])
                weights = np.array(memo(distinct.to_pylist()), float)
                parts.append(model.expected(np.bincount(owner, weights=weights[word], minlength=part.stop - part.start)))
            yield pa.array(np.concatenate(parts))

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without those of an expected severity of ``toxic_from`` or more, all columns unchanged."""
    name = free_name(docs, "severity")
    scored = docs.withColumn(name, severity(fit_on_labels(docs, labels), "text"))
    return scored.where(F.col(name) < toxic_from).select(*docs.columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity and whether it counts as toxic."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = docs.select("doc_id", severity(fit_on_labels(docs, labels), "text").alias("severity"))
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_FROM).alias("toxic"))
