"""Quality of texts from their lines, labelled together by a linear-chain conditional random field.

Each line is good or bad. Its own signs, those of the lines around it and the label of the line
before decide; the forward-backward pass gives each line's probability of being good, and the
lines' probabilities, weighted by length, give the text's.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.learning import bounded_sample, fit_logistic, fold, sigmoid

#: Labelled documents that the field is fitted on: so many of each label, at most.
SAMPLE_ROWS = 1_500
ROUNDS = 120
SPACE, LOWER, UPPER, DIGIT, STOP, SIGN, OTHER = range(7)
#: Kinds of characters; those beyond the table count as lower-case letters.
KINDS = np.array([
    SPACE if c.isspace() else UPPER if c.isupper() else LOWER if c.isalpha() else DIGIT if c.isdigit() else STOP if c in ".,;:'\"?-()" else SIGN if c < "\x80" else OTHER
    for c in map(chr, range(0x2000))
] + [LOWER], "u1")


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths, and the number of lines of each text (1 at least)."""
    points = np.frombuffer("".join(f"{text}\n" for text in texts).encode("utf-32-le"), "<u4")
    ends = np.flatnonzero(points == 10)
    line_counts = np.array([text.count("\n") + 1 for text in texts])
    sizes = np.diff(ends, prepend=-1)
    kind = KINDS[np.minimum(points, len(KINDS) - 1)]
    starts = ends - sizes + 1
    count = [np.add.reduceat((kind == k).view("u1"), starts, dtype="i8") for k in range(7)]
    word_ends = np.append((kind[:-1] != SPACE) & (kind[1:] == SPACE), False)
    words = np.add.reduceat(word_ends.view("u1"), starts, dtype="i8")
    marked = np.append((kind[:-1] >= SIGN) & (kind[1:] == SPACE), False)
    marks = np.add.reduceat(marked.view("u1"), starts, dtype="i8")
    repeated, echoes = [], []
    for text in texts:
        lines = text.split("\n")
        times = Counter(lines)
        repeated += [times[line] > 1 and line != "" for line in lines]
        echoes += [sum(map(eq, own := line.split(), own[1:])) for line in lines]
    long, filled = np.maximum(1, sizes - 1), np.maximum(1, words)
    letters = np.maximum(1, count[LOWER] + count[UPPER])
    features = np.stack([
        count[UPPER] / letters, count[DIGIT] / long, count[STOP] / filled, count[SIGN] / filled, count[OTHER] / long,
        np.minimum(2.0, letters / filled / 8), np.log1p(words) / 4, marks / filled, np.array(repeated, "f8"), np.array(echoes) / filled, (words == 0) * 1.0,
    ], axis=1)
    return features, sizes - 1, line_counts


class LineField:
    """A conditional random field over the lines of texts, with states bad (0) and good (1)."""

    def __init__(self, width: int):
        self.weights, self.moves = np.zeros(3 * width + 1), np.zeros((2, 2))

    @staticmethod
    def around(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Each line's features with those of the lines before and after it in its text (or zeros)."""
        ends = np.cumsum(counts)
        before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
        before[ends - counts], after[ends - 1] = 0, 0
        return np.hstack([features, before, after, np.ones((len(features), 1))])

    def marginals(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected numbers of moves between states."""
        good = sigmoid(x @ self.weights)
        emit, move = np.stack([1 - good, good], axis=1), np.exp(self.moves)
        order = np.argsort(-counts, kind="stable")
        starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
        # All texts step on together; the shorter ones drop out at the end.
        steps = [starts[: np.searchsorted(-lengths, -t, side="left")] + t for t in range(int(lengths[0]))]
        forward, back = emit.copy(), np.ones_like(emit)
        norm = lambda v: v / v.sum(1, keepdims=True)
        forward[steps[0]] = norm(emit[steps[0]])
        for at in steps[1:]:
            forward[at] = norm((forward[at - 1] @ move) * emit[at])
        for at in reversed(steps[1:]):
            back[at - 1] = norm((back[at] * emit[at]) @ move.T)
        moved = np.zeros((2, 2))
        if len(steps) > 1:
            later = np.concatenate(steps[1:])
            pair = forward[later - 1][:, :, None] * move * (back[later] * emit[later])[:, None, :]
            moved = (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        return norm(forward * back)[:, 1], moved

    def fit(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> None:
        """Raise the likelihood of the line labels (Adam on the exact gradient)."""
        x = self.around(features, counts)
        inner = np.ones(len(x), bool)
        inner[np.cumsum(counts) - counts] = False
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[np.flatnonzero(inner) - 1], labels[inner]), 1)
        first = second = np.zeros(len(self.weights) + 4)
        for step in range(1, ROUNDS + 1):
            p, moved = self.marginals(x, counts)
            slope = np.append(x.T @ (labels - p) / len(x) - 1e-3 * self.weights, (seen - moved).ravel() / len(x) - 1e-3 * self.moves.ravel())
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            change = 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            self.weights = self.weights + change[:-4]
            self.moves = self.moves + change[-4:].reshape(2, 2)

    def summaries(self, texts: list[str]) -> np.ndarray:
        """For each text the length-weighted share of good lines (as it is and as log odds) and its length."""
        features, sizes, counts = line_features(texts)
        p, _ = self.marginals(self.around(features, counts), counts)
        starts = np.cumsum(counts) - counts
        weights = np.maximum(sizes, 1)
        share = np.clip(np.add.reduceat(p * weights, starts) / np.add.reduceat(weights, starts), 1e-6, 1 - 1e-6)
        return np.stack([share, np.log(share / (1 - share)) / 5, np.log1p(np.add.reduceat(sizes, starts)) / 10], axis=1)


def quality(df: DataFrame, labels: DataFrame, *, threshold: float = 0.3) -> DataFrame:
    """Score every text of df from 0 to 1; the higher, the likelier it is good.

    df has doc_id and text; labels has doc_id and quality (0 or 1) for some documents, of which those
    in fold 0 are never learned from; their lines take the document's label. Returns df's columns
    with held_out (fold 0), score and predicted (1 from threshold on) at the end, in place of columns
    of those names. Null texts count as empty. Without labels of both kinds, all scores are 1.
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality")).where(fold() != 0)
    sizes = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    kept = df.select(*[f"`{c}`" for c in df.columns if c not in ("held_out", "score", "predicted")]).withColumn("held_out", fold() == 0)
    if len(sizes) < 2:
        return kept.withColumn("score", F.lit(1.0)).withColumn("predicted", F.lit(1))
    sample = df.select("doc_id", "text").join(F.broadcast(bounded_sample(marked, "quality", SAMPLE_ROWS)), "doc_id").select("text", "quality").toPandas()
    texts, good = [text or "" for text in sample["text"]], sample["quality"].to_numpy()
    features, _, counts = line_features(texts)
    field = LineField(features.shape[1])
    field.fit(features, counts, np.repeat(good, counts))
    rate = sizes[1] / sum(sizes.values())
    shares = np.where(good == 1, rate / max(1, good.sum()), (1 - rate) / max(1, (good == 0).sum())) * len(good)
    last = fit_logistic(field.summaries(texts), good, shares)
    shared = df.sparkSession.sparkContext.broadcast((field, last))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        field, last = shared.value
        for batch in batches:
            texts = [text or "" for text in batch]
            found = [field.summaries(texts[i : i + 256]) for i in range(0, len(texts), 256)]
            yield pd.Series(sigmoid(np.vstack(found) @ last[:-1] + last[-1]) if found else [], dtype="f8")

    return kept.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
