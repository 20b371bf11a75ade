"""SentencePiece encoding and decoding of whole texts with a merge-type (BPE) vocabulary.

A text is encoded by an agenda: every adjacent pair of symbols that forms a piece waits in a
queue ordered by the piece's score, the best pair merges first (ties: the leftmost), and the
merged symbol forms new pairs with its neighbours. No piece crosses from a word into the next
blank, so words are encoded one at a time and remembered; each newly met word is also encoded by
the sentencepiece library, in one call per Arrow batch, and a difference stops the job.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏḀ-ỿ"
#: A text's words, which encode alone: blanks, other signs, then Latin letters; or a line end.
WORD = re.compile(rf" *[^ \n{LATIN}]*[{LATIN}]+| *[^ \n{LATIN}]+|\n| +")
#: What no piece may hold for that: a sign after a Latin letter, a blank after a sign, a line end.
BORDER = rf"[{LATIN}][^{LATIN}]|[^{BLANK}]{BLANK}|\n"
#: Words that a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 600_000


def model_path(folder: str | None = None) -> str:
    """The vocabulary file in folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceEncoder:
    """Encodes and decodes texts with one model; made once in each Python worker.

    The model must keep texts as they are (no normalisation but a blank put before the text),
    which the constructor checks.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte)
        self.ids = {
            self.library.id_to_piece(i): i for i in range(size) if not any(kind(i) for kind in special)
        }
        self.priority = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = self.library.eos_id()
        self.decimals = list(map(str, range(size)))
        if any(re.search(BORDER, piece) for piece in self.ids):
            raise ValueError("a piece of this model crosses the border between words")
        if self.library.decode(self.library.encode("  a   ﬁ ")) != "  a   ﬁ ":
            raise ValueError("this model normalises texts")
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word, in which blanks are already written as BLANK."""
        symbols = self._merge_short(word) if len(word) < 64 else self._merge_long(word)
        found: list[int] = []
        for symbol in symbols:
            known = self.ids.get(symbol)
            found += [self.byte_ids[b] for b in symbol.encode()] if known is None else [known]
        return found

    def _merge_short(self, word: str) -> list[str]:
        """The agenda as a list: at each place the priority of the pair that starts there."""
        priority, never = self.priority.get, float("inf")
        symbols = list(word)
        agenda = list(map(priority, map(add, word, word[1:]), repeat(never)))
        while agenda and (best := min(agenda)) != never:
            i = agenda.index(best)
            symbols[i] = merged = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = priority(merged + symbols[i + 1], never)
            if i:
                agenda[i - 1] = priority(symbols[i - 1] + merged, never)
        return symbols

    def _merge_long(self, word: str) -> list[str]:
        """The agenda as a heap, so that time stays near-linear in the word's length."""
        symbols: list[str | None] = list(word)
        count = len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        priority = self.priority
        agenda = [
            (priority[pair], i, pair)
            for i in range(count - 1)
            if (pair := word[i : i + 2]) in priority
        ]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] is None or right >= count or symbols[left] + symbols[right] != pair:
                continue  # one of its symbols has merged with another meanwhile
            symbols[left], symbols[right] = pair, None
            after[left] = following = after[right]
            if following < count:
                before[following] = left
                if (new := pair + symbols[following]) in priority:
                    heapq.heappush(agenda, (priority[new], left, new))
            if (leading := before[left]) >= 0 and (new := symbols[leading] + pair) in priority:
                heapq.heappush(agenda, (priority[new], leading, new))
        return [symbol for symbol in symbols if symbol is not None]

    def learn(self, words: set[str]) -> None:
        """Encode new words by the agenda and hold them against the library's result."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        # The library puts a blank before each text; behind a line end a word stands alone.
        alone = self.library.encode([f"\n{word}" for word in new], num_threads=1)
        for word, (_, _, *expected) in zip(new, alone):
            ids = self.merge(word.replace(" ", BLANK))
            if ids != expected:
                raise ValueError(f"the agenda and the library encode {word!r} differently")
            self.known[word] = array("I", ids).tobytes()

    @staticmethod
    def words(text: str) -> list[str]:
        return WORD.findall(" " + text.replace(BLANK, " ")) if text else []

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text its ids, end id included."""
        split = [self.words(text) for text in texts]
        self.learn(set().union(*split))
        end = array("I", [self.end]).tobytes()
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)) + end, "u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_column(
    df: DataFrame,
    outputs: dict[str, tuple[pa.DataType, str, Callable]],
    *,
    text: str = "text",
    model_file: str | None = None,
) -> DataFrame:
    """Add columns made of each row's token ids; every row stays, whatever else it holds.

    outputs: for each new column its Arrow type, its Spark type and a function of (encoder, ids). A null text counts as empty: it has the end id alone. A column of the same name
    is replaced. Rows keep their order and partition; nothing is shuffled.
    """
    with open(model_file or model_path(), "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model.value)
        for whole in rows:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                made: dict[str, list] = {name: [] for name in outputs}
                for ids in own.encode([x or "" for x in batch[text].to_pylist()]):
                    for name, (_, _, value) in outputs.items():
                        made[name].append(value(own, ids))
                kept = [i for i, name in enumerate(batch.schema.names) if name not in outputs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i) for i in kept]
                    + [pa.array(made[name], kind) for name, (kind, _, _) in outputs.items()],
                    names=[batch.schema.names[i] for i in kept] + list(outputs),
                )

    kept = [f for f in df.schema.fields if f.name not in outputs]
    schema = ", ".join(
        [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept]
        + [f"`{name}` {kind}" for name, (_, kind, _) in outputs.items()]
    )
    return df.mapInArrow(batches, schema)


def encode(df: DataFrame, *, text: str = "text", model_file: str | None = None) -> DataFrame:
    """Add token_ids (array<int>), each text's ids with the end id."""
    return encode_column(
        df, {"token_ids": (pa.list_(pa.int32()), "array<int>", lambda _, ids: ids.astype("i4"))},
        text=text, model_file=model_file,
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def round_trip_digests(df: DataFrame, *, model_file: str | None = None) -> DataFrame:
    """Per document: the number of its ids, and digests of the ids and of the text they decode to."""
    return encode_column(
        df.select("doc_id", "text"),
        {
            "n_tokens": (pa.int64(), "bigint", lambda _, ids: len(ids)),
            "ids_sha256": (pa.string(), "string", lambda own, ids: _sha256(" ".join(map(own.decimals.__getitem__, ids.tolist())))),
            "decoded_sha256": (pa.string(), "string", lambda own, ids: _sha256(own.decode(ids))),
        },
        model_file=model_file,
    ).drop("text")
