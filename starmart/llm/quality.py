"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives every word, and every word *shape* (case, digits and marks), a
sparse random index vector. A word's meaning vector is the sum of the index vectors
found beside it in the sample, so words used alike get like vectors without any
matrix factorisation. A document is the mean vector of its words and of their shapes,
with the share of words that repeat the one before. A network with one hidden layer
turns that into a probability, whose temperature is fitted on documents kept out of
its training.
"""

from __future__ import annotations

import re
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.samples import labelled_sample
from starmart.llm.text import LOWER, Memo, fold, id_and_text, map_texts
from starmart.sources.tables import read_table

#: Rows of the vector table: words are hashed into the first part, shapes into the rest.
WORDS, SHAPES = 1 << 15, 1 << 11

DIMENSIONS = 48

#: Places of an index vector that are not zero.
NONZERO = 6

#: Labelled documents that vectors and network are trained on, at most.
SAMPLE = 10_000

HIDDEN = 24

_KINDS = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)


def word_rows(word: bytes) -> int:
    """The table rows of a word and of its shape, packed into one number."""
    shape = re.sub(rb"([Aa0])\1+", rb"\1", word.translate(_KINDS))
    return (zlib.crc32(word.translate(LOWER)) % WORDS) << 32 | (WORDS + zlib.crc32(shape[:12]) % SHAPES)


def index_vectors() -> np.ndarray:
    """Sparse random vectors of +1 and -1, the same in every process."""
    random = np.random.default_rng(7)
    vectors = np.zeros((WORDS + SHAPES, DIMENSIONS), np.float32)
    places = random.integers(0, DIMENSIONS, (len(vectors), NONZERO))
    vectors[np.arange(len(vectors))[:, None], places] = random.choice([-1, 1], places.shape)
    return vectors


def word_vectors(documents: list[np.ndarray]) -> np.ndarray:
    """Unit vectors: each row's own index vector plus the mean of those beside it in the documents."""
    index = index_vectors()
    context, count = np.zeros(index.shape), np.ones(len(index))
    for at in range(0, len(documents), 200):
        packed = np.concatenate(documents[at : at + 200])
        words, shapes = packed >> 32, packed & 0xFFFFFFFF
        rows = np.concatenate([words[1:], words[:-1], words, shapes])
        beside = np.concatenate([words[:-1], words[1:], shapes, words])
        count += np.bincount(rows, minlength=len(index))
        for place, column in enumerate(index.T):
            context[:, place] += np.bincount(rows, column[beside], len(index))
    context /= count[:, None]
    vectors = index / np.sqrt(NONZERO) + context
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(packed: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A document's features: mean word vector, mean shape vector, share of repeats, log length."""
    if not len(packed):
        return np.zeros(2 * DIMENSIONS + 2, np.float32)
    repeats = (packed[1:] == packed[:-1]).mean() if len(packed) > 1 else 0
    return np.concatenate([vectors[packed >> 32].mean(0), vectors[packed & 0xFFFFFFFF].mean(0), [4 * repeats, np.log1p(len(packed)) / 8]])


@dataclass
class QualityModel:
    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def odds(self, pooled: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.tanh(pooled @ first + first_bias) @ second + second_bias

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(pooled) / self.temperature, -30, 30)))


def train(documents: list[np.ndarray], labels: np.ndarray, passes: int = 60, rate: float = 3e-3, decay: float = 1e-4) -> QualityModel:
    """Build word vectors, fit the network with Adam on four fifths of the documents and its temperature on the rest."""
    vectors = word_vectors(documents)
    random = np.random.default_rng(11)
    width = 2 * DIMENSIONS + 2
    layers = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    model = QualityModel(vectors, tuple(layers), 1.0)
    if not documents:
        return model
    pooled = np.stack([pool(d, vectors) for d in documents]).astype(float)
    order = random.permutation(len(pooled))
    kept, fitted = order[: len(order) // 5], order[len(order) // 5 :]
    moments, step = [[np.zeros_like(x), np.zeros_like(x)] for x in layers], 0
    for _ in range(passes):
        random.shuffle(fitted)
        for part in np.array_split(fitted, -(-len(fitted) // 64)):
            x, step = pooled[part], step + 1
            hidden = np.tanh(x @ layers[0] + layers[1])
            slope = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - labels[part]) / len(part)
            back = np.outer(slope, layers[2]) * (1 - hidden**2)
            for layer, moment, pull in zip(layers, moments, (x.T @ back, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)), strict=True):
                pull = pull + decay * layer
                moment[0] = 0.9 * moment[0] + 0.1 * pull
                moment[1] = 0.999 * moment[1] + 0.001 * pull**2
                layer -= rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
    if len(kept):
        odds, truth = model.odds(pooled[kept]), labels[kept]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -odds, odds) / t).mean()
        model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return model


def _packed(memo: Memo, text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(memo.__getitem__, words), np.int64, len(words))


def train_quality(labelled: DataFrame, text_column: str = "text") -> QualityModel:
    """Train on documents with a 0/1 column ``label``; they must be few enough for one machine."""

    def rows(ids, texts):
        memo = Memo(word_rows)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "words": [_packed(memo, t).tobytes() for t in texts]})

    keyed = labelled.select((F.col("known_label") + 2 * F.xxhash64(text_column).bitwiseAND((1 << 40) - 1)).alias("key"), text_column)
    found = map_texts(id_and_text(keyed, "key", text_column), rows, "id long, words binary").toArrow().sort_by("id")
    labels = found.column("id").to_numpy() % 2 if found.num_rows else np.zeros(0)
    return train([np.frombuffer(w, np.int64) for w in found.column("words").to_pylist()], labels)


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``score``) for every whole text; null and empty texts get the network's answer to an empty document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batch(ids, texts):
        model, memo = shared.value, Memo(word_rows)
        pooled = np.stack([pool(_packed(memo, t), model.vectors) for t in texts]) if texts else np.zeros((0, 2 * DIMENSIONS + 2))
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "score": pa.array(model.score(pooled), pa.float64())})

    return map_texts(id_and_text(docs, id_column, text_column), batch, "id long, score double").withColumnRenamed("id", id_column)


def quality(docs: DataFrame, labels: DataFrame, cut: float = 0.3) -> DataFrame:
    """Scores from labels outside part 0 of 5 of the ids, which is held out; ``predicted`` is 1 from ``cut`` on."""
    known = labelled_sample(docs, labels.where(fold("doc_id", 5) != 0), "quality", SAMPLE)
    return score_quality(docs, train_quality(known)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted")
    )


def quality_job(spark: SparkSession, data: str) -> DataFrame:
    """Every document's probability of being good training text."""
    return quality(read_table(spark, data, "documents"), read_table(spark, data, "labels"))
