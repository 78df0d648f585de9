"""Score texts for toxicity by their toxic passages.

Every word gets the log-odds of standing in a toxic text.  They come from
labelled texts under Dirichlet priors: a word's prior is what its beginning
says, so unseen forms of a known stem still count.  Words that speak clearly
for toxicity score above zero, all others a little below.  A linear-time scan
then finds every maximal scoring segment, and the tail of such segments'
scores in clean texts (an exponential law) says how surprising each one is.
A text's probability follows from the evidence of all its passages together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from tristat.llm.batches import slices, with_text_columns
from tristat.llm.hashing import between
from tristat.llm.words import Words, words

# Labelled texts that a model is fitted on, at most.
TRAINING_ROWS = 10_000

# Word beginnings, in bytes, that serve as priors; the last step is the whole word.
STEMS = (4, 5, 6, 7)
PRIOR = 20.0  # weight of the prior, in texts
LEAST_TEXTS = 3  # a word or stem in fewer labelled texts says no more than its prior

# A word must be e^2 times likelier in toxic texts to count; others cost this much.
CLEAR = 2.0
COST = 0.2

# Passages as surprising as this are expected once in so many clean texts.
SIGNIFICANT = 0.05

PASSAGES = ArrayType(
    StructType([StructField("first", IntegerType()), StructField("last", IntegerType()), StructField("score", DoubleType())])
)


def features(found: Words) -> np.ndarray:
    """Hashes of every word's stems and of the word itself: a row for each step."""
    steps = [between(found.total, found.starts, np.minimum(found.ends, found.starts + n)) ^ np.uint64(n) for n in STEMS]
    return np.stack([*steps, between(found.total, found.starts, found.ends)])


@dataclass
class Counts:
    """Labelled texts (all, toxic ones) that hold each stem or word, sorted by hash, and its prior's place."""

    texts: int
    toxic: int
    keys: np.ndarray
    n: np.ndarray
    n_toxic: np.ndarray

    def log_odds(self, steps: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
        """Score of each word; with its text's ``label`` (0, 1), as if that text hadn't been counted."""
        own = 0 if label is None else 1
        toxic = 0 if label is None else label
        base = (self.toxic - toxic + 0.5) / (self.texts - own + 1)
        rate = np.broadcast_to(base, steps.shape[1:])
        for step in steps:
            at = np.minimum(np.searchsorted(self.keys, step), len(self.keys) - 1)
            known = self.keys[at] == step
            rate = np.where(known, (self.n_toxic[at] - toxic + PRIOR * rate) / (self.n[at] - own + PRIOR), rate)
        return np.log(rate / (1 - rate)) - np.log(base / (1 - base))


@dataclass
class Model:
    """Word counts, the exponential tail of clean texts' segments and the weights of a text's evidence."""

    counts: Counts
    decay: float
    density: float
    weights: np.ndarray

    def probability(self, total: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        x = self.weights @ evidence(self.decay, total, n_words)
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def evidence(decay: float, total: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(decay * total), np.log1p(n_words)])


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as ``first, last, score``, in linear time (Ruzzo and Tompa)."""
    up = np.flatnonzero(scores > 0)
    total = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, last
    for i in up.tolist():
        low, high, first = total[i], total[i + 1], i
        while True:
            j = len(kept) - 1
            skipped = []
            while j >= 0 and kept[j][0] >= low:
                skipped.append(j)
                j -= 1
            if j < 0 or kept[j][1] >= high:
                kept.append((low, high, first, i))
                break
            low, first = kept[j][0], kept[j][2]
            del kept[j:]
    return [(a, b, float(high - low)) for low, high, a, b in kept]


def scan(found: Words, scores: np.ndarray) -> list[list[tuple[int, int, float]]]:
    """Segments of every text."""
    scores = np.where(scores > CLEAR, scores - CLEAR, -COST)
    any_up = np.add.reduceat(np.append(scores > 0, False), found.first[:-1]) * (np.diff(found.first) > 0) if len(found.first) > 1 else []
    return [segments(scores[found.first[i] : found.first[i + 1]]) if up else [] for i, up in enumerate(any_up)]


def count_words(labelled: DataFrame, text: str) -> Counts:
    """Texts by stem or word, over ``labelled`` texts with their label in ``y``."""

    def count(batches):
        for batch in batches:
            for a, b in slices(batch.column(0)):
                found = words(batch.column(0).slice(a, b - a))
                toxic = batch.column(1).slice(a, b - a).to_numpy()[found.text]
                for step in features(found):
                    # Once for each text.
                    _, at = np.unique(step ^ (found.text.astype(np.uint64) << np.uint64(40)), return_index=True)
                    keys, where = np.unique(step[at], return_inverse=True)
                    n, t = np.bincount(where, minlength=len(keys)), np.bincount(where, toxic[at], len(keys))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(n), pa.array(t.astype(np.int64))], names=["key", "n", "t"]
                    )

    size = labelled.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    sums = labelled.select(text, "y").mapInArrow(count, "key bigint, n bigint, t bigint").groupBy("key")
    # Most words stand in as many toxic texts as chance has it, give or take one;
    # without them the table is a fraction of the size.
    by_chance = F.col("n") * F.lit((size[1] + 0.5) / (size[0] + 1))
    told = (F.col("n") >= LEAST_TEXTS) & (F.abs(F.col("t") - by_chance) >= 1)
    found = sums.agg(F.sum("n").alias("n"), F.sum("t").alias("t")).where(told).toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    # A key that no word has keeps the table from being empty.
    last = np.array([np.iinfo(np.uint64).max], np.uint64)
    return Counts(
        size[0], size[1], np.append(keys[order], last), np.append(found["n"].to_numpy()[order], 0), np.append(found["t"].to_numpy()[order], 0)
    )


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a weak ridge, by Newton's method."""
    w, ridge = np.zeros(len(x)), np.diag([1e-6, *[1e-2] * (len(x) - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-9)) @ x.T + ridge, x @ (p - y) + ridge @ w)
    return w


def fit(
    documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", rows: int = TRAINING_ROWS
) -> Model:
    """Fit a model on up to ``rows`` labelled documents.

    ``labels`` holds a 0 or 1 in ``label`` for some ``key`` values; other labels
    and null keys are passed over.  If a larger table is given, rows are taken
    in the order of their keys' hashes.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).cast("bigint").alias("y"))
    taken = usable.dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(rows)
    labelled = documents.select(key, text).join(F.broadcast(taken), key).select(text, "y")
    counts = count_words(labelled, text)
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def measure(batches):
        for batch in batches:
            for a, b in slices(batch.column(0)):
                found, y = words(batch.column(0).slice(a, b - a)), batch.column(1).slice(a, b - a).to_numpy()
                each = scan(found, shared.value.log_odds(features(found), y[found.text]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(y), pa.array(np.diff(found.first)), pa.array([len(s) for s in each], pa.int64()), pa.array([sum(x[2] for x in s) for s in each], pa.float64())],
                    names=["y", "n_words", "n", "total"],
                )

    seen = labelled.mapInArrow(measure, "y bigint, n_words bigint, n bigint, total double").toArrow()
    shared.destroy()
    y, n_words, n, total = (seen[c].to_numpy() for c in ("y", "n_words", "n", "total"))
    clean = y == 0
    decay = (n[clean].sum() + 1) / (total[clean].sum() + 1)
    density = (n[clean].sum() + 1) / (n_words[clean].sum() + 1)
    if len(set(y.tolist())) < 2:  # nothing to tell apart
        share = (y.sum() + 0.5) / (len(y) + 1) if len(y) else 1e-3
        weights = np.array([np.log(share / (1 - share)), 0.0, 0.0])
    else:
        weights = logistic(evidence(decay, total, n_words), y)
    return Model(counts, decay, density, weights)


def score_toxicity(documents: DataFrame, model: Model, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append each text's toxicity and its toxic passages.

    * ``toxicity`` -- probability that the text is toxic;
    * ``n_segments`` -- its maximal scoring segments;
    * ``toxic_passages`` -- the significant ones: first and last word number
      (from 0) and score.

    A null or empty text has no passages and the probability of one without
    any.  Input columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = StructType(
        [StructField("toxicity", DoubleType()), StructField("n_segments", LongType()), StructField("toxic_passages", PASSAGES)]
    )

    def start():
        model = shared.value

        def compute(texts: pa.Array) -> list:
            out: list[list] = [[], [], []]
            for a, b in slices(texts):
                found = words(texts.slice(a, b - a))
                steps = features(found)
                _, at, back = np.unique(steps[-1], return_index=True, return_inverse=True)
                each = scan(found, model.counts.log_odds(steps[:, at])[back])
                n_words = np.diff(found.first)
                total = np.array([sum(s[2] for s in x) for x in each])
                out[0] += model.probability(total, n_words).tolist()
                out[1] += [len(x) for x in each]
                expected = model.density * n_words
                out[2] += [
                    [dict(zip(("first", "last", "score"), s)) for s in x if e * np.exp(-model.decay * s[2]) < SIGNIFICANT]
                    for x, e in zip(each, expected)
                ]
            return out

        return compute

    return with_text_columns(documents, text, added, start, keep_text)
