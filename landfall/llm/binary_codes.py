"""Learned binary codes of vectors: principal directions turned by iterative quantisation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that the rotation is learned from, at most; every vector is then coded.
SAMPLE_ROWS = 5_000
BITS = 64


def usable(embedding: str) -> Column:
    """Whether a vector can be compared: not null or zero, without null or non-finite components."""
    return F.expr(
        f"coalesce({embedding} is not null and exists({embedding}, x -> x != 0) and forall({embedding}, "
        "x -> x is not null and not isnan(x) and abs(x) < double('infinity')), false)"
    )


def learn_rotation(vectors: np.ndarray, rounds: int = 30, bits: int = BITS, seed: int = 7) -> np.ndarray:
    """Directions (one per bit) whose signs lose least of the vectors' angles.

    The vectors' principal directions are turned so that each vector comes near a corner of the
    cube: by turns, take the nearest corners, then the rotation that best fits them.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    _, principal = np.linalg.eigh(unit.T @ unit)
    principal = principal[:, ::-1][:, :bits]
    flat = unit @ principal
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
        turn = left @ right
    return principal @ turn


def sample(vectors: DataFrame, row_id: str) -> dict[int, np.ndarray]:
    """The SAMPLE_ROWS vectors of lowest hash, by their length."""
    rows = (
        vectors.select(F.xxhash64(row_id, "embedding").alias("h"), "embedding")
        .orderBy("h").limit(SAMPLE_ROWS).collect()
    )
    lengths: dict[int, list] = {}
    for row in rows:
        lengths.setdefault(len(row["embedding"]), []).append(row["embedding"])
    return {n: np.array(own, "f8") for n, own in lengths.items()}


def rotations(vectors: DataFrame, row_id: str) -> dict[int, np.ndarray]:
    """A rotation for each length of vector, learned from a sample."""
    return {n: learn_rotation(own) for n, own in sample(vectors, row_id).items()}


def codes(vectors: np.ndarray, known: dict[int, np.ndarray]) -> np.ndarray:
    """One 64-bit code per row; lengths that the sample lacked get unturned directions."""
    length = vectors.shape[1]
    bits = vectors @ known.get(length, np.eye(length, min(length, BITS))) > 0
    return np.packbits(np.pad(bits, ((0, 0), (0, BITS - bits.shape[1]))), axis=1).view("<i8")[:, 0]
