"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Labels mark whole documents, but it takes one sentence to make a document toxic. A
logistic model scores each sentence from its words; noisy-or combines them: a document
is clean only if each of its sentences is. The gradient of the document's likelihood
flows back to the sentences, so the model learns which ones carry the label.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.samples import labelled_sample
from starmart.llm.text import LOWER, Memo, fold, id_and_text, map_texts
from starmart.sources.tables import read_table

#: Number of weights; features are hashed into them.
WEIGHTS = 1 << 18

#: Labelled documents that the model is trained on, at most.
SAMPLE = 16_000

#: Standard errors by which a feature's share of toxic and of clean documents must differ for it to get a weight.
EVIDENCE = 6.0

ENDS = b".!?"
PUNCTUATION = b".,;:!?\"'()[]{}<>*#|-_"


def word_features(word: bytes) -> tuple[int, int, int]:
    """Hashed features of a word without its punctuation: itself and its first four and five letters."""
    core = word.translate(LOWER).strip(PUNCTUATION)
    letters = core.decode("utf-8", "replace")
    return tuple(
        zlib.crc32(part.encode("utf-8", "replace"), kind) % WEIGHTS for kind, part in enumerate((letters, letters[:4], letters[:5]))
    )


def sentence_words(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The words of a text and where each sentence starts; a line end also ends a sentence."""
    words = text.replace(b"\n", b" . ").split()
    if not words:
        return [b""], np.zeros(1, np.int64)
    ends = np.fromiter((w[-1] in ENDS for w in words), bool, len(words))
    return words, np.concatenate([[0], np.flatnonzero(ends[:-1]) + 1])


@dataclass
class SentenceModel:
    """Log-odds of a toxic sentence: ``bias`` plus the weights of its words' features."""

    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from a text to (document score, sentence scores, words, sentence starts)."""
        memo = Memo(lambda w: float(self.weights[list(word_features(w))].sum()))

        def score(text: bytes):
            words, starts = sentence_words(text)
            each = np.add.reduceat(np.fromiter(map(memo.__getitem__, words), np.float64, len(words)), starts)
            odds = np.clip(each + self.bias, -30, 30)
            return float(-np.expm1(-np.logaddexp(0, odds).sum())), 1 / (1 + np.exp(-odds)), words, starts

        return score


def telling_features(documents: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Which features occur in clearly different shares of toxic and of clean documents."""
    count, seen = np.zeros(2), np.zeros((2, WEIGHTS))
    for label, features, _ in documents:
        count[label] += 1
        seen[label, np.unique(features)] += 1
    count = np.maximum(count, 1)
    share = seen.sum(0) / count.sum()
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / count).sum())
    return np.abs(seen[1] / count[1] - seen[0] / count[0]) > EVIDENCE * error


def train(documents: Callable[[], Iterable[tuple[int, np.ndarray, np.ndarray]]], rounds: int = 60, rate: float = 0.3, decay: float = 1e-4) -> SentenceModel:
    """Fit a sentence model by AdaGrad on the noisy-or likelihood.

    ``documents()`` gives, as often as it is called, (label, features with a row per word,
    sentence starts). Only telling features are held, so memory stays far below the texts'.
    """
    used = telling_features(documents())
    labels, spans, sentence, feature, total = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for label, features, starts in documents():
        word, column = np.nonzero(used[features])
        sentence.append(np.searchsorted(starts, word, side="right") - 1 + total)
        feature.append(features[word, column])
        labels.append(label)
        spans.append(len(starts))
        total += len(starts)
    weights, bias, squares, bias_square = np.zeros(WEIGHTS), -6.0, np.full(WEIGHTS, 1e-6), 1e-6
    if not labels:
        return SentenceModel(weights, bias)
    labels, owner = np.array(labels, float), np.repeat(np.arange(len(spans)), spans)
    sentence, feature = np.concatenate(sentence), np.concatenate(feature)
    for _ in range(rounds):
        odds = np.clip(np.bincount(sentence, weights[feature], total) + bias, -30, 30)
        clean = np.bincount(owner, np.logaddexp(0, odds), len(labels))  # minus log of the chance that all are clean
        toxic = np.maximum(-np.expm1(-clean), 1e-9)
        slope = (1 - labels / toxic)[owner] / (1 + np.exp(-odds)) / len(labels)
        pull = np.bincount(feature, slope[sentence], WEIGHTS) + decay * weights / len(labels)
        squares += pull * pull
        weights -= rate * pull / np.sqrt(squares)
        bias_square += slope.sum() ** 2
        bias -= rate * slope.sum() / np.sqrt(bias_square)
    return SentenceModel(weights, float(bias))


def train_toxicity(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> SentenceModel:
    """Train on documents with a 0/1 column ``label``; they must be few enough for one machine."""

    def features(ids, texts):
        memo = Memo(word_features)
        rows = []
        for text in texts:
            words, starts = sentence_words(text)
            rows.append((np.array([memo[w] for w in words], "<i4").tobytes(), starts.astype("<i8").tobytes()))
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "words": [r[0] for r in rows], "starts": [r[1] for r in rows]})

    rows = labelled.select((F.col("known_label") + 2 * F.monotonically_increasing_id()).alias("key"), text_column)
    found = map_texts(id_and_text(rows, "key", text_column), features, "id long, words binary, starts binary").toArrow()

    def documents():
        for part in found.to_batches():
            for i, words, starts in zip(*(part.column(c) for c in ("id", "words", "starts")), strict=True):
                yield i.as_py() % 2, np.frombuffer(words.as_buffer(), "<i4").reshape(-1, 3), np.frombuffer(starts.as_buffer(), "<i8")

    return train(documents)


def score_toxicity(docs: DataFrame, model: SentenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text.

    Returns the id, ``score`` (0 to 1) and ``offending``: the number, score and words of
    each sentence that is more likely toxic than not. Null and empty texts count as one
    sentence without words and so get the lowest score a document can have.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batch(ids, texts):
        score = shared.value.scorer()
        scores, offending = [], []
        for text in texts:
            total, each, words, starts = score(text)
            ends = np.append(starts[1:], len(words))
            scores.append(total)
            offending.append([
                {"sentence": int(n), "score": float(each[n]), "text": b" ".join(words[starts[n] : ends[n]]).decode("utf-8", "replace")}
                for n in np.flatnonzero(each > 0.5)
            ])
        kind = pa.list_(pa.struct([("sentence", pa.int32()), ("score", pa.float64()), ("text", pa.string())]))
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64()), "offending": pa.array(offending, kind)})

    schema = "id long, score double, offending array<struct<sentence: int, score: double, text: string>>"
    return map_texts(id_and_text(docs, id_column, text_column), batch, schema).withColumnRenamed("id", id_column)


def toxicity(docs: DataFrame, labels: DataFrame, cut: float = 0.7) -> DataFrame:
    """Scores from labels outside part 1 of 3 of the ids, which is held out; ``predicted`` is 1 from ``cut`` on."""
    known = labelled_sample(docs, labels.where(fold("doc_id", 3) != 1), "toxic", SAMPLE, balanced=True)
    return score_toxicity(docs, train_toxicity(known)).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"), "offending"
    )


def toxicity_job(spark: SparkSession, data: str) -> DataFrame:
    """Every document's toxicity and its offending sentences."""
    return toxicity(read_table(spark, data, "documents"), read_table(spark, data, "labels"))
