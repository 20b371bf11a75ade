"""Toxicity of texts whose words may be disguised.

Writers disguise insults with digits and signs for letters, letters set apart and letters repeated.
Each such stretch becomes a lattice of what its signs may stand for, and the likeliest reading under
a character language model of the corpus replaces it. The restored text is then scored by its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.learning import bounded_sample, fit_logistic, fold, sigmoid

#: What signs may stand for in a disguised word.
LEET = {
    "0": "ou", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Characters of the language model: 0 is a word's border, the last one any other letter.
CODES = {letter: i + 1 for i, letter in enumerate(LETTERS)}
SIZE = len(LETTERS) + 2
WORD = re.compile(r"[^\W\d_]+")
PLAIN = re.compile(r"(?<!\S)[^\W\d_]+(?=[.,;:?]?(?!\S))")
_SIGNS = "".join(map(re.escape, LEET))
#: Stretches worth a lattice: a word with a sign right before or after a letter, a letter three times
#: or more in a row, and single letters set apart by single blanks or marks.
DISGUISED = re.compile(
    rf"(?<![^\W_])(?:[^\W\d_]|[{_SIGNS}])*(?:[{_SIGNS}][^\W\d_]|[^\W\d_][{_SIGNS}])(?:[^\W\d_]|[{_SIGNS}])*"
    r"|[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*"
    rf"|(?<![^\W_])(?:(?:[^\W\d_]|[{_SIGNS}])[ .\-_*]){{3,}}[^\W\d_](?![^\W_])"
)
#: Costs (in nats) of a sign read as a letter or as a border, of a repeat and of a gap left out.
SIGN_COST, BORDER_COST, REPEAT_COST, GAP_COST = 0.5, 6.0, 0.1, 0.1
#: After a word's last letter, marks are mostly punctuation. A character that stands just twice mostly
#: means two letters.
MARKS, MARK_COST, DOUBLE_COST = "!|+(", 0.1, 9.0
#: Labelled documents that the word scores are learned from: so many of each label, at most.
SAMPLE_ROWS = 2_500
#: Weight, in documents, of the general rate of toxic documents in a word's score.
PRIOR_DOCUMENTS = 10.0


def language_model(df: DataFrame) -> np.ndarray:
    """Cost in nats of each character after two others, counted over all texts of df."""
    table = np.zeros(0x250, "i8")
    for c in map(chr, range(0x250)):
        low = c.lower()
        table[ord(c)] = CODES.get(low, SIZE - 1 if c.isalpha() else 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, waiting, n = np.zeros(SIZE**3, "i8"), [np.empty(0, "i8")], 0
        for batch in batches:
            for text in batch["text"]:
                points = np.frombuffer(f"  {text or ''} ".encode("utf-32-le"), "<u4")
                code = np.where(points < 0x250, table[np.minimum(points, 0x24F)], SIZE - 1)
                waiting.append((code[:-2] * SIZE + code[1:-1]) * SIZE + code[2:])
                n += len(code)
                if n > 1 << 20:
                    seen += np.bincount(np.concatenate(waiting), minlength=SIZE**3)
                    waiting, n = [np.empty(0, "i8")], 0
        seen += np.bincount(np.concatenate(waiting), minlength=SIZE**3)
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"code": at, "n": seen[at]})

    counts = df.select("text").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    three = np.zeros(SIZE**3)
    three[counts["code"]] = counts["n"]
    three = three.reshape((SIZE,) * 3)
    two, one = three.sum(0), three.sum((0, 1))
    p1 = (one + 1) / (one.sum() + SIZE)
    p2 = (two + 5 * p1) / (two.sum(1, keepdims=True) + 5)
    p3 = (three + 5 * p2[None]) / (three.sum(2, keepdims=True) + 5)
    return -np.log(p3).astype("f4")


def restore(stretch: str, costs: np.ndarray) -> str:
    """The likeliest reading of one disguised stretch, in lower case (Viterbi over its lattice).

    A sign is read as a letter it stands for or as a border; a letter equal to the one before it, or
    a gap, may be left out. Paths that end in the same two characters compete; the cheapest stays.
    Each path ends in a border, so signs at the end are letters only if they complete a word.
    """
    # A reading is its last letter and the reading before it, so long ones cost no more a step.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    stretch = stretch.lower()
    last_letter = max((i for i, sign in enumerate(stretch) if sign.isalpha()), default=-1)
    for i, sign in enumerate(stretch):
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        border = MARK_COST if i > last_letter and sign in MARKS else BORDER_COST
        again = i > 0 and sign == stretch[i - 1]
        if sign in LEET:
            choices = [(letter, SIGN_COST) for letter in LEET[sign]] + [(" ", border)] * (not again)
        elif sign.isalpha():
            choices = [(sign, 0.0)]
        else:
            choices = [(" ", BORDER_COST)]
        skip = GAP_COST if sign in " .-_*" else None
        if again:
            twice = sign not in (stretch[max(0, i - 2) : i - 1], stretch[i + 1 : i + 2])
            skip = DOUBLE_COST if twice else REPEAT_COST
        for (a, b), (cost, text) in paths.items():
            moves = [((b, c), cost + extra + float(costs[a, b, c]), (letter, text)) for letter, extra in choices for c in [CODES.get(letter, 0 if letter == " " else SIZE - 1)]]
            if skip is not None:
                moves.append(((a, b), cost + skip, text))
            if i > last_letter and text and text[0] == " ":  # more signs after the word's end
                moves.append(((a, b), cost + border, text))
            for state, new, shown in moves:
                if state not in following or new < following[state][0]:
                    following[state] = new, shown
        paths = following
    ended = ((cost + (float(costs[a, b, 0]) if b else 0.0), text) for (a, b), (cost, text) in paths.items())
    letters, rest = [], min(ended, key=lambda path: path[0])[1]
    while rest:
        letters.append(rest[0])
        rest = rest[1]
    return "".join(reversed(letters)).strip()


#: Kinds of characters for the quick search: 1 letter, 2 sign with a reading, 3 gap.
KINDS = np.array([1 if c.isalpha() else 2 if c in LEET else 3 if c in " .-_*" else 0 for c in map(chr, range(0x250))], "u1")


def plain_words(texts: Iterable[str | None]) -> frozenset[str]:
    """The words that at least two texts spell out in letters alone."""
    seen = Counter(word for text in texts for word in set(PLAIN.findall((text or "").lower())))
    return frozenset(word for word, n in seen.items() if n > 1)


class Restorer:
    """Restores whole texts; remembers stretches that come again.

    With words, a stretch stays as it is unless its likeliest reading consists of these: "idi0t" hides
    a word, "mp3", "4th" and "C++" don't.
    """

    def __init__(self, costs: np.ndarray, words: frozenset[str] | None = None):
        def read(stretch: str) -> str:
            found = restore(stretch, costs)
            return found if words is None or words.issuperset(WORD.findall(found)) else stretch

        self.long, self.short = read, lru_cache(50_000)(read)

    def read(self, stretch: str) -> str:
        return (self.short if len(stretch) < 100 else self.long)(stretch)

    @staticmethod
    def suspects(text: str) -> np.ndarray:
        """Places of signs beside letters, of letters three in a row and of four letters set apart."""
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kind = KINDS[np.minimum(points, len(KINDS) - 1)]
        letter, same = kind == 1, points[1:] == points[:-1]
        single = (kind[1:-1] != 0) & (kind[1:-1] != 3) & (kind[2:] == 3) & (kind[:-2] != 1)
        return np.concatenate([
            np.flatnonzero((kind[:-1] == 2) & letter[1:] | letter[:-1] & (kind[1:] == 2)),
            np.flatnonzero(same[1:] & same[:-1] & letter[2:]),
            np.flatnonzero(single[:-4] & single[2:-2] & single[4:]) + 1 if len(single) > 4 else np.empty(0, int),
        ])

    def __call__(self, text: str) -> str:
        places = np.sort(self.suspects(f" {text} ")) - 1 if text else ()
        parts, done = [], 0
        for place in map(int, places):
            if place < done:
                continue
            # From the start of the word to its end, or as far as the letters set apart go.
            start = max(done, text.rfind(" ", done, max(place, 0)) + 1, text.rfind("\n", done, max(place, 0)) + 1)
            end = place + 400
            found = DISGUISED.search(text, start, end)
            while found and found.end() == end < len(text):  # it goes on
                end += 8 * (end - start)
                found = DISGUISED.search(text, start, end)
            if found and found.start() <= place + 1:
                parts += text[done : found.start()], self.read(found[0])
                done = found.end()
        return "".join([*parts, text[done:]])


def word_features(word: str) -> list[str]:
    """The word itself and, for a longer word, its beginnings."""
    return [word, *[f"{word[:n]}+" for n in range(4, min(9, len(word)))]]


class ToxicWords:
    """Word scores learned from labelled texts, and what their strongest words say of a text."""

    def __init__(self, texts: list[str], labels: np.ndarray, folds: np.ndarray, rate: float):
        """Counts words in most folds and learns from fold 1 how far to trust them."""
        words = [set(WORD.findall(text.lower())) for text in texts]
        seen = Counter(), Counter()
        counted = folds != 1
        for own, label, use in zip(words, labels, counted):
            if use:
                seen[label].update({f for word in own for f in word_features(word)})
        # Each label is weighed by its true share, whatever the sample holds of it.
        shares = [(1 - rate) / max(1, ((labels == 0) & counted).sum()), rate / max(1, ((labels == 1) & counted).sum())]
        scale = counted.sum()
        self.scores: dict[str, float] = {}
        for feature, n in seen[1].items():
            toxic, clean = n * shares[1] * scale, seen[0][feature] * shares[0] * scale
            p = (toxic + PRIOR_DOCUMENTS * rate) / (toxic + clean + PRIOR_DOCUMENTS)
            if p > 2 * rate:
                self.scores[feature] = math.log(p / (1 - p))
        self.least = math.log(rate / (1 - rate)) if 0 < rate < 1 else -5.0
        self.known: dict[str, float] = {}
        x = np.array([self.features(own) for own in words])
        own_weights = np.where(labels == 1, rate / max(1, (labels == 1).sum()), (1 - rate) / max(1, (labels == 0).sum())) * len(labels)
        use = ~counted if len(set(labels[~counted])) == 2 else counted | True
        self.coefficients = fit_logistic(x[use], labels[use], own_weights[use], ridge=0.1)

    def features(self, words: set[str]) -> tuple[float, float, float]:
        """The two strongest words' scores, and how much the strong words say together."""
        if len(self.known) > 200_000:
            self.known.clear()
        known, found = self.known, []
        for word in words:
            score = known.get(word)
            if score is None:
                score = known[word] = max((self.scores.get(f, self.least) for f in word_features(word)), default=self.least)
            if score > self.least:
                found.append(score)
        first, second = ([*sorted(found, reverse=True), self.least, self.least])[:2]
        return first, second, math.log1p(sum(1 for x in found if x > 0))

    def score(self, text: str) -> float:
        x = np.array([*self.features(set(WORD.findall(text.lower()))), 1.0])
        return float(sigmoid(x @ self.coefficients))


def toxicity(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of df from 0 to 1; the higher, the likelier it is toxic.

    df has doc_id and text; labels has doc_id and toxic (0 or 1) for some documents, of which those
    in fold 0 are never learned from. Returns df's columns with held_out (fold 0), score and
    predicted (1 from a score of 0.5) at the end, in place of columns of those names. Null and empty
    texts are scored as texts without words. Without labels of both kinds, all scores are 0.
    """
    texts = df.select("doc_id", "text")
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(fold() != 0)
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    kept = df.select(*[f"`{c}`" for c in df.columns if c not in ("held_out", "score", "predicted")]).withColumn("held_out", fold() == 0)
    if len(sizes) < 2:
        return kept.withColumn("score", F.lit(0.0)).withColumn("predicted", F.lit(0))
    sample = texts.join(F.broadcast(bounded_sample(marked, "toxic", SAMPLE_ROWS)), "doc_id").select("text", "toxic", fold().alias("fold")).toPandas()
    costs = language_model(df)
    words = plain_words(sample["text"])
    restorer = Restorer(costs, words)
    model = ToxicWords([restorer(t or "") for t in sample["text"]], sample["toxic"].to_numpy(), sample["fold"].to_numpy(), sizes[1] / sum(sizes.values()))
    model.known.clear()
    shared = df.sparkSession.sparkContext.broadcast((costs, words, model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        costs, words, model = shared.value
        restored = Restorer(costs, words)
        for batch in batches:
            yield pd.Series([model.score(restored(text or "")) for text in batch], dtype="f8")
        model.known.clear()  # the worker lives on

    return kept.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
