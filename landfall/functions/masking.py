"""Column expressions that put invented values in the place of personal data.

All depend on a secret.  It comes in as a one-row subquery (``secret_column``), so
neither query plans nor event logs hold its text, and nobody can undo or repeat the
masking without it.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_HALF = 31
_ROUNDS = range(4)


def secret_column(spark: SparkSession, secret: str) -> Column:
    """The secret as a value that plans show only as a subquery."""
    if not secret:
        raise ValueError("masking needs a secret")
    return spark.createDataFrame([(secret,)], "secret string").scalar()


def _digest(secret: Column, label: str, value: Column) -> Column:
    """Hex digits that tell nothing about ``value`` without the secret; two passes, as HMAC has them."""
    inner = F.sha2(F.concat_ws("|", secret, F.lit(label), value.cast("string")), 256)
    return F.sha2(F.concat_ws("|", secret, inner), 256)


def _mixed(number: Column, secret: Column, rounds) -> Column:
    """A Feistel network on 62 bits: with the rounds in reverse order it undoes itself."""
    low_bits = F.lit((1 << _HALF) - 1)
    halves = F.struct(F.shiftright(number, _HALF).alias("a"), number.bitwiseAND(low_bits).alias("b"))

    def step(state: Column, turn: Column) -> Column:
        text = F.concat_ws("|", secret, turn.cast("string"), state["b"].cast("string"))
        key = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long").bitwiseAND(low_bits)
        return F.struct(state["b"].alias("a"), state["a"].bitwiseXOR(key).alias("b"))

    # The halves change places at the end, so the same steps lead back.
    return F.aggregate(
        F.array(*[F.lit(r) for r in rounds]), halves, step, lambda s: F.shiftleft(s["b"], _HALF).bitwiseOR(s["a"])
    )


def masked_id(value: Column, secret: Column) -> Column:
    """Another id for each id: no two get the same, none keeps its own, and NULL stays NULL.

    The id is scrambled, moved on by one and unscrambled.  Both ways are one-to-one,
    and a number moved on by one is never the same, so this holds for
    all ids without any table of pairs.  The upper two bits of a
    long stay, so ids from 0 to 2**62 - 1 get ids in that range.
    """
    value = value.cast("long")
    low_bits = F.lit((1 << 2 * _HALF) - 1)
    moved = (_mixed(value.bitwiseAND(low_bits), secret, _ROUNDS) + 1).bitwiseAND(low_bits)
    return value.bitwiseAND(F.lit(-1 << 2 * _HALF)).bitwiseOR(_mixed(moved, secret, reversed(_ROUNDS)))


def masked_text(pattern: str, value: Column, secret: Column) -> Column:
    """Invented text: ``pattern`` with %s for 12 hex digits; equal texts get equal ones, and NULL stays NULL."""
    return F.when(value.isNotNull(), F.format_string(pattern, F.substring(_digest(secret, pattern, value), 1, 12)))
