"""Token-id files of independent Zstandard frames, written and read by Spark tasks.

A file holds the ids of many documents as little-endian unsigned 32-bit integers. Each frame holds
some whole documents and can be decompressed alone; a skippable frame with the documents' index
and the seek table of the public Zstandard seekable format, with a checksum for each frame, end the
file. A reader fetches the tables, then only the frames of the documents asked for, and checks them.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Uncompressed bytes after which a frame is closed; a longer document gets a frame of its own.
FRAME_BYTES = 1 << 20
INDEX_MAGIC, SEEK_MAGIC, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
INDEX = np.dtype([("doc_id", "<i8"), ("frame", "<u4"), ("first", "<u4"), ("count", "<u4")])
SEEK = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
#: White space as the vocabulary's splitting pattern knows it (Python's has four signs more).
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
WORD = re.compile(rf"{SPACE}*{OTHER}+|{SPACE}+")
LETTERS = re.compile(r" ?[^\W\d_]+")
#: Words that a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
#: Arrow schema of what the writer reports for each file, in Spark's notation.
FILES = "part int, path string, documents long, tokens long"


class WordEncoder(dict):
    """Encodes texts with the tokenizers library, each distinct word once.

    No token reaches from a sign into the white space after it, so a text's ids are those of its
    words (white space with the signs after it) in a row; nor from a letter into another sign, so
    a word's letters go straight to the vocabulary's merges. A text that spells out one of the
    vocabulary's added tokens goes to the library as a whole, which gives that token its own id.
    """

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.merges = self.library.model
        # The vocabulary spells each byte as one character: itself if it is printable, else one from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        self.spelling = {b: 256 + i for i, b in enumerate(others)}

    def __missing__(self, word: str) -> bytes:
        if letters := LETTERS.match(word):
            spelled = letters[0].encode().decode("latin-1").translate(self.spelling)
            ids = [token.id for token in self.merges.tokenize(spelled)]
            rest = word[letters.end() :]
        elif word[0] == "\n" and len(word) > 1 and not word[1].isspace():
            found = self[word] = self["\n"] + self[word[1:]]
            return found
        else:
            ids, rest = self.library.encode(word, add_special_tokens=False).ids, ""
        found = self[word] = array("I", ids).tobytes() + (self[rest] if rest else b"")
        return found

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if any(token in text for token in self.added):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, WORD.findall(text)))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core already
    return WordEncoder(vocabulary)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class FrameWriter:
    """Writes documents' ids to one file, frame by frame."""

    def __init__(self, file):
        self.file, self.pack = file, zstandard.ZstdCompressor(level=3).compress
        self.open: list[bytes] = []
        self.size = 0
        self.index: list[tuple[int, int, int, int]] = []
        self.frames: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        if self.size and self.size + len(ids) > FRAME_BYTES:
            self._close_frame()
        self.index.append((doc_id, len(self.frames), self.size // 4, len(ids) // 4))
        self.open.append(ids)
        self.size += len(ids)

    def _close_frame(self) -> None:
        plain = b"".join(self.open)
        packed = self.pack(plain)
        self.file.write(packed)
        self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.open, self.size = [], 0

    def finish(self) -> None:
        if self.open:
            self._close_frame()
        index = zstandard.ZstdCompressor().compress(np.array(self.index, INDEX).tobytes())
        self.file.write(_skippable(INDEX_MAGIC, index + struct.pack("<I", len(index))))
        seek = np.array(self.frames, SEEK).tobytes() + struct.pack("<IBI", len(self.frames), 0x80, SEEK_END)
        self.file.write(_skippable(SEEK_MAGIC, seek))


def read_documents(file, doc_ids: Iterable[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of the documents asked for (all by default) in the file's order.

    file is a seekable binary file. Only the frames that hold those documents are read; a frame
    whose checksum differs raises ValueError.
    """
    size = file.seek(0, 2)
    file.seek(size - 9)
    count, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEK_END or flags != 0x80:
        raise ValueError("no seek table with checksums at the end of the file")
    seek_at = size - 9 - count * SEEK.itemsize - 8
    file.seek(seek_at + 8)
    frames = np.frombuffer(file.read(count * SEEK.itemsize), SEEK)
    file.seek(seek_at - 4)
    (length,) = struct.unpack("<I", file.read(4))
    file.seek(seek_at - 4 - length)
    index = np.frombuffer(zstandard.ZstdDecompressor().decompress(file.read(length)), INDEX)
    if doc_ids is not None:
        index = index[np.isin(index["doc_id"], list(doc_ids))]
    starts = np.concatenate([[0], np.cumsum(frames["packed"], dtype="i8")])
    at, ids = -1, np.empty(0, "<u4")
    for doc_id, frame, first, n in index.tolist():
        if frame != at:
            file.seek(int(starts[frame]))
            plain = zstandard.ZstdDecompressor().decompress(
                file.read(int(frames["packed"][frame])), max_output_size=int(frames["plain"][frame])
            )
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != frames["check"][frame]:
                raise ValueError(f"frame {frame} is damaged")
            at, ids = frame, np.frombuffer(plain, "<u4")
        yield doc_id, ids[first : first + n]


def write_token_files(
    df: DataFrame, folder: str, *, vocabulary_file: str | None = None, end_id: int = 0
) -> DataFrame:
    """Tokenize whole texts and write their ids in ascending doc_id order; one row per file.

    df has doc_id and text; a null text counts as empty and has end_id alone. A null doc_id sorts
    first and is stored as the smallest 64-bit integer. Repeated doc_ids stay, in any order among
    themselves. folder is a new folder on storage that every executor reaches. A file is written
    under a name of its own and then renamed, so a task that runs again or twice leaves one whole
    file. Files are numbered in doc_id order; each row gives number, path, documents and tokens.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        vocabulary = df.sparkSession.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = part = store = None
        tokens = documents = 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.iloc[start : start + 256]
                if writer is None:
                    part = int(rows["part"].iloc[0])
                    store, root = fs.FileSystem.from_uri(folder)
                    store.create_dir(root, recursive=True)
                    own, final = f"{root}/.{uuid.uuid4().hex}", f"{root}/ids-{part:06d}.zst"
                    file = store.open_output_stream(own, compression=None)
                    writer = FrameWriter(file)
                encode = _encoder(vocabulary.value).encode
                for doc_id, text in zip(rows["doc_id"], rows["text"]):
                    ids = encode(text or "")
                    writer.add(int(doc_id), ids + end)
                    tokens += len(ids) // 4 + 1
                documents += len(rows)
        if writer is not None:
            writer.finish()
            file.close()
            store.move(own, final)
            yield pd.DataFrame(
                {"part": [part], "path": [f"{folder}/ids-{part:06d}.zst"], "documents": [documents], "tokens": [tokens]}
            )

    return (
        df.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text")
        .withColumn("tie", F.monotonically_increasing_id() % 64)  # splits a much repeated doc_id
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInPandas(write, FILES)
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files that write_token_files reports, read by a task for each file.

    start counts the ids of all documents before it; ids_crc32 is the CRC-32 of its own ids' bytes.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                store, place = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_file(place) as file:
                    for doc_id, ids in read_documents(file):
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                            rows = []
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file: their running total fits one task at any size of corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return (
        placed.select("path", "start", (F.row_number().over(Window.orderBy("part")) - 1).alias("number"))
        .repartitionById(max(1, files.count()), "number")
        .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
        .withColumn("doc_id", F.when(F.col("doc_id") != -(2**63), F.col("doc_id")))
    )


def token_file_digests(df: DataFrame, folder: str, *, vocabulary_file: str | None = None) -> DataFrame:
    """Write df's ids into folder and report each document as the files hold it."""
    files = write_token_files(df, folder, vocabulary_file=vocabulary_file)
    return read_token_files(files.checkpoint())
