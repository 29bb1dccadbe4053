"""Text scoring with a log-bilinear neural model trained by noise-contrastive estimation.

The model predicts a token from the two before it: their vectors, weighted by position,
add up to a context vector, and each candidate's log-odds are its bias plus its vector
times the context. It knows the most frequent words of the corpus by name and all others
by a class made from their ending; within a class a word's share follows its count, so
every word, unseen ones included, has a probability.

Training covers every token of the training documents. Each task trains on its own
documents from a common start, telling true tokens from noise drawn by frequency, and
Spark averages the tasks' parameters, weighted by tokens. Because contexts add up in the
exponent, the sums that normalise all pairs of context tokens are one matrix product, and
a scored token costs a few lookups.

Counts of all words stay in a table. The most frequent are broadcast, up to a fixed
number; the rest are joined to the documents that hold them by a 64-bit hash.
"""

from __future__ import annotations

import copy
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import LOWER, Memo, fold, id_and_text, map_texts
from starmart.session import materialize
from starmart.sources.tables import read_table

#: Words known by name (the end of a text is one) and classes for all others.
NAMED, CLASSES = 768, 256

DIMENSIONS = 16
CONTEXT = 2

#: Noise tokens that each batch of tokens is told from.
NOISE = 32
BATCH = 1024

#: Tokens that the common start of all tasks is trained on, roughly at most, and how often.
START_TOKENS, START_PASSES = 2_000_000, 2

#: Words whose counts are broadcast, at most.
FREQUENT = 100_000

#: Different words a counting task holds before it passes them on.
COUNTED = 400_000

END = b""


def word_key(word: bytes) -> int:
    """A signed 64-bit hash that stands for a word."""
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def word_class(word: bytes) -> int:
    """The class of a word that isn't known by name, from its last letters."""
    return zlib.crc32(word.rstrip(b".,;:!?\"'()")[-3:]) % CLASSES


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(``key``, ``class``, ``n``) for every different word and for the end of a text."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "key": pa.array(map(word_key, counts), pa.int64()), "class": pa.array(map(word_class, counts), pa.int32()), "n": pa.array(counts.values(), pa.int64()),
        })

    def count(parts):
        counts = Counter()
        for part in parts:
            for text in part.column("body").to_pylist():
                counts.update(text.translate(LOWER).split())
                counts[END] += 1
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    body = F.coalesce(F.col(text_column).cast("binary"), F.lit("").cast("binary")).alias("body")
    counted = docs.select(body).mapInArrow(count, "key long, class int, n long")
    return counted.groupBy("key", "class").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What a task needs to turn words into model ids and counts.

    ``slots`` maps a frequent word's key to its place in ``ids`` and ``log_counts``;
    class c of all other words has place ``len(slots) + c``.
    """

    slots: dict[int, int]
    ids: np.ndarray
    log_counts: np.ndarray
    class_logs: np.ndarray  # log10 of each id's class size; 0 for words known by name
    unigram: np.ndarray
    tokens: int
    words: int

    def memo(self) -> Memo:
        def place(word: bytes) -> int:
            found = self.slots.get(word_key(word))
            return len(self.slots) + word_class(word) if found is None else found

        return Memo(place)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Read the totals and the most frequent words from a stored count table."""
    step = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(step.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).orderBy(F.desc("level")).collect()
    words, tokens = sum(r.words for r in levels), sum(r.tokens for r in levels)
    held, least = 0, 1 << 30
    for r in levels:
        held += r.words
        if held > FREQUENT:
            break
        least = r.level
    frequent = sorted(((r.n, r.key, r[1]) for r in counts.where(step >= least).collect()), key=lambda r: (r[1] != word_key(END), -r[0], r[1]))
    named = frequent[:NAMED]
    by_class = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(r[1],) for r in named] or [(0,)], "key long")), "key", "left_anti")
    sizes = {r["class"]: (r.tokens, r.words) for r in by_class.groupBy("class").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect()}
    classes = np.array([sizes.get(c, (0, 0)) for c in range(CLASSES)], float)
    unigram = np.concatenate([[r[0] for r in named], np.zeros(NAMED - len(named)), classes[:, 0]]) + 0.5
    return Vocabulary(
        slots={r[1]: i for i, r in enumerate(frequent)},
        ids=np.array([i if i < NAMED else NAMED + r[2] for i, r in enumerate(frequent)] + list(range(NAMED, NAMED + CLASSES)), np.int32),
        log_counts=np.log10(np.array([r[0] for r in frequent] + [0] * CLASSES) + 0.5),
        class_logs=np.concatenate([np.zeros(NAMED), np.log10(classes[:, 0] + 0.5 * (classes[:, 1] + 1))]),
        unigram=(unigram / unigram.sum()).astype(np.float32),  # training is several times faster without doubles
        tokens=tokens,
        words=words,
    )


def sum_by_id(ids: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each id, as a table of ``size`` rows."""
    width = rows.shape[1]
    cells = (ids[:, None].astype(np.int64) * width + np.arange(width)).ravel()
    return np.bincount(cells, rows.ravel(), size * width).reshape(size, width).astype(np.float32)


@dataclass
class LogBilinear:
    """Parameters: candidate biases and vectors, context vectors, position weights."""

    bias: np.ndarray
    target: np.ndarray
    context: np.ndarray
    position: np.ndarray
    squares: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def start(cls, unigram: np.ndarray) -> LogBilinear:
        random = np.random.default_rng(3)
        shape = (len(unigram), DIMENSIONS)
        values = (np.log(unigram), random.normal(0, 0.2, shape), random.normal(0, 0.2, shape), np.ones((CONTEXT, DIMENSIONS)))
        return cls(*(x.astype(np.float32) for x in values))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.bias, self.target.ravel(), self.context.ravel(), self.position.ravel()])

    @classmethod
    def from_flat(cls, values: np.ndarray) -> LogBilinear:
        size = NAMED + CLASSES
        bias, target, context, position = np.split(values, np.cumsum([size, size * DIMENSIONS, size * DIMENSIONS]))
        return cls(bias, target.reshape(size, -1), context.reshape(size, -1), position.reshape(CONTEXT, -1))

    def learn(self, before: np.ndarray, token: np.ndarray, unigram: np.ndarray, random: np.random.Generator, rate: float = 0.3) -> None:
        """One step of noise-contrastive estimation on a batch; ``before`` holds the context tokens by position."""
        noise = np.searchsorted(np.cumsum(unigram, dtype=float), random.random(NOISE) * 0.999999)
        weighted = self.context * self.position[:, None]
        predicted = sum(weighted[place][before[place]] for place in range(CONTEXT))
        known, others = self.target[token], self.target[noise]
        offset = self.bias - np.log(NOISE * unigram)
        true = 1 / (1 + np.exp(np.clip((predicted * known).sum(1) + offset[token], -30, 30)))
        false = -1 / (1 + np.exp(-np.clip(predicted @ others.T + offset[noise], -30, 30)))
        pull = true[:, None] * known + false @ others
        size = len(unigram)
        by_target = sum_by_id(token, true[:, None] * predicted, size)
        np.add.at(by_target, noise, false.T @ predicted)
        by_context = np.stack([sum_by_id(before[place], pull, size) for place in range(CONTEXT)])
        sums = [
            np.bincount(token, true, size) + np.bincount(noise, false.sum(0), size),
            by_target,
            (by_context * self.position[:, None]).sum(0),
            (by_context * self.context).sum(1),
        ]
        self.squares = self.squares or [np.full_like(x, 1.0) for x in sums]
        for values, step, square in zip((self.bias, self.target, self.context, self.position), sums, self.squares, strict=True):
            square += step * step
            values += rate * step / np.sqrt(square)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 of each candidate's weight after each token in either place, and of the sum over candidates for each pair."""
        near, far = ((self.context * weight) @ self.target.T for weight in self.position)
        near = near + self.bias
        low, high = near.max(1, keepdims=True), far.max(1, keepdims=True)
        total = np.log(np.exp(near - low) @ np.exp(far - high).T) + low + high.T
        return tuple((x / np.log(10)).astype(np.float32) for x in (near, far, total))


def with_contexts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens before each token, by position, for texts that each end in token 0."""
    ends = np.flatnonzero(ids == 0) + 1
    before = np.zeros((CONTEXT, len(ids)), ids.dtype)
    for place in range(CONTEXT):
        before[place, place + 1 :] = ids[: len(ids) - place - 1]
        for extra in range(place):
            late = ends + extra
            before[place, late[late < len(ids)]] = 0
    return before, ids


def _tokens(texts: list[bytes], known: Vocabulary, memo: Memo) -> np.ndarray:
    """The model ids of the texts' tokens, end tokens included."""
    words = [w for t in texts for w in (*t.translate(LOWER).split(), END)]
    return known.ids[np.fromiter(map(memo.__getitem__, words), np.int64, len(words))]


def _pass_over(model: LogBilinear, ids: np.ndarray, unigram: np.ndarray, random: np.random.Generator) -> None:
    before, token = with_contexts(ids)
    for at in range(0, len(token), BATCH):
        model.learn(before[:, at : at + BATCH], token[at : at + BATCH], unigram, random)


def train_model(docs: DataFrame, known: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> LogBilinear:
    """Train on every token of every text and average the tasks' parameters.

    Parameters can be averaged if all tasks start from the same half-trained model, so one
    machine first trains on about :data:`START_TOKENS` tokens of texts picked by a hash of their id,
    so a text that many documents share is picked no more often than others.
    """
    context = docs.sparkSession.sparkContext
    words = context.broadcast(known)
    rows = id_and_text(docs, id_column, text_column)
    body = rows.select("body")

    def encode(parts):
        memo = words.value.memo()
        for part in parts:
            yield pa.RecordBatch.from_pydict({"ids": [_tokens([t], words.value, memo).tobytes() for t in part.column("body").to_pylist()]})

    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < START_TOKENS / max(known.tokens, 1) * 1_000_000).select("body")
    texts = sorted(picked.mapInArrow(encode, "ids binary").toArrow().column("ids").to_pylist())
    model, random = LogBilinear.start(known.unigram), np.random.default_rng(5)
    random.shuffle(texts)
    ids = np.frombuffer(b"".join(texts), np.int32)
    for _ in range(START_PASSES):
        _pass_over(model, ids, known.unigram, random)
    started = context.broadcast(model)

    def learn(parts):
        known, model, random = words.value, copy.deepcopy(started.value), np.random.default_rng(7)
        memo, seen = known.memo(), 0
        for part in parts:
            ids = _tokens(part.column("body").to_pylist(), known, memo)
            _pass_over(model, ids, known.unigram, random)
            seen += len(ids)
        if seen:
            values = model.flat().astype(float)
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(values)), "value": values * seen, "weight": np.full(len(values), float(seen))})

    learned = body.mapInArrow(learn, "cell long, value double, weight double")
    cells = learned.groupBy("cell").agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow()
    values = model.flat().astype(float)
    values[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    return LogBilinear.from_flat(values)


def score_texts(docs: DataFrame, counts: DataFrame, known: Vocabulary, model: LogBilinear, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text; null and empty texts hold the end alone.

    Returns the id, ``n_tokens`` and ``n_known`` (tokens seen in training), ``base_score``
    (log10 probability by counts alone) and ``score`` (log10 probability by the model).
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, model))
    unit = float(np.log10(known.tokens + 0.5 * (known.words + 1)))

    def batch(ids, texts):
        known, model = shared.value
        memo, (near, far, total), frequent = known.memo(), model.tables(), len(known.slots)
        rows = []
        for text in texts:
            words = [*text.translate(LOWER).split(), END]
            slots = np.fromiter(map(memo.__getitem__, words), np.int64, len(words))
            tokens = known.ids[slots]
            one, two = np.append(0, tokens[:-1]), np.append([0, 0], tokens[:-2])[: len(tokens)]
            rare = np.flatnonzero(slots >= frequent)
            logs = np.where(slots < frequent, known.log_counts[slots], 0.0)
            by_model = (near[one, tokens].astype(float) + far[two, tokens] - total[one, two]).sum()
            rows.append((
                len(words), len(words) - len(rare), logs.sum() - len(words) * unit,
                by_model + logs[tokens >= NAMED].sum() - known.class_logs[tokens].sum(), [word_key(words[i]) for i in rare],
            ))
        kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64(), "rare": pa.list_(pa.int64())}
        columns = {name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())}
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64())} | columns)

    schema = "id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    partly = map_texts(id_and_text(docs, id_column, text_column), batch, schema)
    partly = materialize(partly.withColumn("row", F.monotonically_increasing_id()), "partly-scored")
    found = F.col("n").isNotNull().cast("long")
    rest = (
        partly.select("row", F.explode("rare").alias("key"))
        .join(counts.select("key", "n").hint("merge"), "key", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("logs"), F.sum(found).alias("found"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return partly.drop("rare").join(rest, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (F.col("base_score") + logs).alias("base_score"), (F.col("score") + logs).alias("score"),
    )


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Scores by a model of the documents outside part 1 of 5 of the ids, which is held out."""
    training = docs.where(fold("doc_id", 5) != 1)
    counts = materialize(count_words(training), "word-counts")
    known = vocabulary(counts)
    scored = score_texts(docs, counts, known, train_model(training, known))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def language_model_job(spark: SparkSession, data: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the neural model."""
    return language_model_scores(read_table(spark, data, "documents"))
