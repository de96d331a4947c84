"""Exact sums of unbounded non-negative integers held as decimal text.

Spark decimals stop at 38 digits, but token amounts reach 78 digits and their sums more.
An amount is split into base-10^18 limbs, each limb is summed as decimal(38,0) by the
ordinary (partially aggregated) `sum`, and carries are propagated once per group at the
end. The same limbs give exact signed differences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenlens.functions.exact import floor_div

LIMB_DIGITS = 18
LIMBS = 5  # 90 digits: room for any 256-bit amount (78 digits)
_BASE = 10**LIMB_DIGITS


def limb(text: Column, k: int) -> Column:
    """Limb k (0 = least significant) of a canonical digit string as decimal(38,0)."""
    padded = F.lpad(text, LIMB_DIGITS * LIMBS, "0")
    start = LIMB_DIGITS * (LIMBS - 1 - k) + 1
    return F.substring(padded, start, LIMB_DIGITS).cast("decimal(38,0)")


def limb_sums(text: Column, prefix: str, when: Column | None = None) -> list[Column]:
    """Aggregate expressions summing each limb of `text` (rows failing `when` add 0)."""
    out = []
    for k in range(LIMBS):
        v = limb(text, k)
        if when is not None:
            v = F.when(when, v).otherwise(F.lit(0).cast("decimal(38,0)"))
        out.append(F.coalesce(F.sum(v), F.lit(0).cast("decimal(38,0)")).alias(f"{prefix}{k}"))
    return out


def _normalize(limbs: list[Column]) -> tuple[list[Column], Column]:
    """Carry-propagate limb sums: returns the low limbs in [0, base) and the signed top."""
    base = F.lit(_BASE).cast("decimal(19,0)")
    digits = []
    carry = F.lit(0).cast("decimal(38,0)")
    for k, s in enumerate(limbs):
        v = (s + carry).cast("decimal(38,0)")
        if k == len(limbs) - 1:
            return digits, v
        d = F.pmod(v, base).cast("decimal(38,0)")
        digits.append(d)
        carry = floor_div(v, base)
    raise ValueError("no limbs")


def _text(limbs: list[Column]) -> Column:
    low, top = _normalize(limbs)
    parts = [top.cast("string")] + [F.lpad(d.cast("string"), LIMB_DIGITS, "0") for d in reversed(low)]
    return F.regexp_replace(F.concat(*parts), "^0+(?=.)", "")


def limbs_to_text(limbs: list[Column]) -> Column:
    """Decimal text of the value sum(limbs[k] * 10^(18 k)); a leading '-' when negative."""
    _, top = _normalize(limbs)
    negated = [(-x).cast("decimal(38,0)") for x in limbs]
    return F.when(top < 0, F.concat(F.lit("-"), _text(negated))).otherwise(_text(limbs))


def limb_columns(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}{k}") for k in range(LIMBS)]


def max_amount(text: Column) -> Column:
    """Aggregate: the largest canonical digit string compared as a number."""
    return F.max(F.struct(F.length(text).alias("n"), text.alias("v")))["v"]
