"""Language of texts by prediction by partial matching.

For each language, a tree of byte contexts of up to three bytes tells how often each byte followed.
A byte costs the logarithm of its share after the longest known context, plus that of the escapes
to shorter ones where it never followed. The language that codes a text in the fewest bits wins. The
counts are frozen after learning, so a text's code length doesn't depend on other texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.learning import bounded_sample, fold

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
ORDER = 3
#: Documents that each language's tree is learned from, at most.
SAMPLE_ROWS = 400
#: A context that came up less often in every language is cut off the tree.
LEAST_COUNT = 8
PART = 1 << 18


class ByteTrees:
    """Code lengths in nats of each byte in each context, one column per language."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        data = {lang: np.frombuffer("\n".join(texts[lang]).lower().encode(), "u1") for lang in self.languages}
        seen = np.flatnonzero(sum(np.bincount(x, minlength=256) for x in data.values()))
        # Bytes never met share symbol 0.
        self.symbol = np.zeros(256, "i8")
        self.symbol[seen] = np.arange(1, len(seen) + 1)
        self.size = n = len(seen) + 1
        coded = [self.symbol[data[lang]] for lang in self.languages]
        counts = np.stack([np.bincount(x, minlength=n) for x in coded])[:, None].astype("f8")
        costs = self._costs(counts, np.full(counts.shape, np.log(n)))
        row = np.zeros(1, "i4")
        for order in range(1, ORDER + 1):
            # A context is the number that its bytes' symbols form, the oldest first.
            contexts = [sum(x[k : len(x) - order + k] * n ** (order - 1 - k) for k in range(order)) for x in coded]
            kept = np.flatnonzero(np.max([np.bincount(c, minlength=n**order) for c in contexts], axis=0) >= LEAST_COUNT)
            place = np.full(n**order, -1, "i8")
            place[kept] = np.arange(len(kept))
            counts = np.zeros((len(coded), len(kept), n))
            for own, context, x in zip(counts, contexts, coded):
                at, follow = place[context], x[order:]
                own += np.bincount(at[at >= 0] * n + follow[at >= 0], minlength=len(kept) * n).reshape(-1, n)
            shorter = costs[:, row[kept % n ** (order - 1)]]
            row = np.tile(row, n)  # a context that isn't kept has the row of the one without its oldest byte
            row[kept] = costs.shape[1] + np.arange(len(kept))
            costs = np.concatenate([costs, self._costs(counts, shorter)], axis=1)
        self.row = row
        self.costs = np.ascontiguousarray(costs.transpose(1, 2, 0).reshape(-1, len(coded)).astype("f4"))

    @staticmethod
    def _costs(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Costs in contexts with the given counts; what never followed escapes to the shorter context."""
        total, kinds = counts.sum(2, keepdims=True), (counts > 0).sum(2, keepdims=True)
        whole = np.log(np.maximum(1, total + kinds))
        escape = np.where(total > 0, whole - np.log(np.maximum(1, kinds)), 0)
        return np.where(counts > 0, whole - np.log(np.maximum(1, counts)), escape + shorter)

    def lengths(self, text: str) -> np.ndarray:
        """The text's whole code length in each language."""
        found = np.zeros(len(self.languages))
        x = self.symbol[np.frombuffer(("\n" * ORDER + text.lower()).encode(), "u1")]
        for start in range(0, len(x) - ORDER, PART):
            own = x[start : start + PART + ORDER]
            context = own[:-ORDER]
            for k in range(1, ORDER):
                context = context * self.size + own[k : k - ORDER]
            found += self.costs[self.row[context].astype("i8") * self.size + own[ORDER:]].sum(0, dtype="f8")
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of the shortest code, and its share of the languages' likelihoods."""
        if not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        lengths = self.lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp(np.maximum(-700, lengths[best] - lengths)).sum())


def language(df: DataFrame) -> DataFrame:
    """Predict the language of every text of df.

    df has doc_id, text and lang; the trees are learned from rows with a language outside fold 0.
    Returns df's columns without lang, then held_out (fold 0), lang_pred (a language that was learned;
    und if the text is null or has no letter, or if nothing could be learned) and score (0 to 1; 0 for
    und), in place of columns of those names.
    """
    sample = (
        bounded_sample(df.where(F.col("lang").isNotNull() & (fold() != 0) & F.col("text").isNotNull()).select("doc_id", "lang", "text"), "lang", SAMPLE_ROWS)
        .select("lang", "text").toPandas()
    )
    made = ("lang", "held_out", "lang_pred", "score")
    kept = df.select(*[f"`{c}`" for c in df.columns if c not in made]).withColumn("held_out", fold() == 0)
    trees = ByteTrees({lang: list(own["text"]) for lang, own in sample.groupby("lang")}) if len(sample) else None
    shared = df.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = shared.value
        for batch in batches:
            found = [trees.predict(text) if trees else (UNKNOWN, 0.0) for text in batch]
            yield pd.DataFrame(found, columns=["lang_pred", "score"], index=batch.index)

    return kept.select(F.struct("*").alias("own"), predict("text").alias("found")).select("own.*", "found.*")
