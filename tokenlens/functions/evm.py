"""Column expressions for raw event logs: shape checks and ERC-20 Transfer decoding.

A log carries indexed 32-byte words in ``topics`` and its other arguments in ``data``.
For a Transfer, topic 0 is the event hash, topics 1 and 2 hold sender and recipient
(an address is the last 20 bytes of its word) and ``data`` is the amount as one word.
Everything here is a built-in Spark expression, so it runs inside whole-stage codegen
except the 256-bit fold, which uses higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keccak-256 of "Transfer(address,address,uint256)", the ERC-20 Transfer event hash.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

# One 32-byte word written as 0x and 64 hex digits of either case.
WORD_PATTERN = r"^0x[0-9a-fA-F]{64}(?![\s\S])"

# An address written as 0x and 40 hex digits of either case.
ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}(?![\s\S])"

ZERO_ADDRESS = "0x" + "0" * 40


def _flag(c: Column) -> Column:
    """A predicate that is false instead of null."""
    return F.coalesce(c, F.lit(False))


def topic_count(topics: str | Column = "topics") -> Column:
    found = F.col(topics) if isinstance(topics, str) else topics
    return F.when(found.isNull(), 0).otherwise(F.size(found))


def is_transfer_topic(topics: str = "topics") -> Column:
    """Topic 0 equals the Transfer hash, ignoring letter case."""
    return _flag(F.lower(F.get(F.col(topics), 0)) == F.lit(TRANSFER_TOPIC))


def data_is_word(data: str = "data") -> Column:
    return _flag(F.col(data).rlike(WORD_PATTERN))


def _three_words(topics: str = "topics") -> Column:
    """Topics 1 and 2 are well-formed words (topic 0 is checked by equality)."""
    t = F.col(topics)
    return _flag(F.get(t, 1).rlike(WORD_PATTERN)) & _flag(F.get(t, 2).rlike(WORD_PATTERN))


def is_transfer_event() -> Column:
    """Three topics led by the Transfer hash and one data word, whatever `removed` and the other topics say."""
    return (topic_count() == 3) & is_transfer_topic() & data_is_word()


def is_transfer_shaped() -> Column:
    """Three well-formed topics led by the Transfer hash and one data word, whatever `removed` says.

    Cheap tests come first and no lambda is used, so the predicate stays in generated code.
    """
    return is_transfer_event() & _three_words()


def is_usable_transfer() -> Column:
    """A Transfer log that can be decoded and was not withdrawn."""
    return ~_flag(F.col("removed")) & is_transfer_shaped()


def reject_reason() -> Column:
    """Why a Transfer-like row cannot be decoded, in a fixed order of checks; null when usable."""
    return (
        F.when(_flag(F.col("removed")), "removed")
        .when(topic_count() == 0, "no_topics")
        .when(topic_count() != 3, "topic_count")
        .when(~_three_words(), "bad_topic")
        .when(F.col("data").isNull(), "no_data")
        .when(~data_is_word(), "bad_data")
    )


def is_transfer_like() -> Column:
    """Rows the quarantine looks at: led by the Transfer hash, or with no topics at all."""
    return is_transfer_topic() | (topic_count() == 0)


def word_to_address(word: Column) -> Column:
    """The address held in a 32-byte word: 0x and its last 40 hex digits, lower case."""
    return F.concat(F.lit("0x"), F.lower(F.substring(word, 27, 40)))


def normalize_address(c: Column) -> Column:
    """Blanks trimmed and lower case, as users' settings are compared."""
    return F.lower(F.trim(c))


def is_address(c: Column) -> Column:
    return _flag(c.rlike(ADDRESS_PATTERN))


def pack_hex(c: Column, digits: int) -> Column:
    """Text as bytes that are equal when the texts are: half as long for 0x and `digits` lower-case hex digits.

    Any other text is kept behind so many zero bytes that it can't be taken for a packed one.
    """
    shaped = c.rlike(rf"^0x[0-9a-f]{{{digits}}}(?![\s\S])")
    return F.when(shaped, F.unhex(F.substring(c, 3, digits))).otherwise(F.concat(F.lit(bytes(digits // 2 + 1)), c.cast("binary")))


def unpack_hex(c: Column, digits: int) -> Column:
    """The text that `pack_hex` was given."""
    other = F.substr(c, F.lit(digits // 2 + 2)).cast("string")
    return F.when(F.length(c) == digits // 2, F.concat(F.lit("0x"), F.lower(F.hex(c)))).otherwise(other)


# 2^64, the weight of the upper half in the decimal fast path.
_TWO_POW_64 = "18446744073709551616"

# Base-10^9 limbs: nine of them hold any value below 10^81 > 2^256.
_LIMB_SQL = """
aggregate(
  transform(sequence(0, 7), i -> cast(conv(substring({h}, 1 + 8 * i, 8), 16, 10) as bigint)),
  array_repeat(cast(0 as bigint), 9),
  (limbs, piece) -> aggregate(
    sequence(0, 8),
    named_struct('out', cast(array() as array<bigint>), 'carry', piece),
    (st, j) -> named_struct(
      'out', concat(st.out, array((limbs[j] * 4294967296 + st.carry) % 1000000000)),
      'carry', (limbs[j] * 4294967296 + st.carry) div 1000000000),
    st -> st.out))
"""


def decode_amount(data: str = "data") -> Column:
    """The Transfer amount held in `data`, in decimal digits without leading zeros."""
    h = F.lower(F.substring(F.col(data), 3, 64))
    small = (
        F.conv(F.substring(h, 35, 14), 16, 10).cast("decimal(38,0)") * F.lit(_TWO_POW_64).cast("decimal(38,0)")
        + F.conv(F.substring(h, 49, 16), 16, 10).cast("decimal(38,0)")
    ).cast("decimal(38,0)").cast("string")
    hex_sql = f"lower(substring({data}, 3, 64))"
    limbs = F.expr(_LIMB_SQL.format(h=hex_sql))
    wide = F.regexp_replace(
        F.concat_ws("", F.transform(F.reverse(limbs), lambda x: F.lpad(x.cast("string"), 9, "0"))),
        "^0+(?=.)",
        "",
    )
    return F.when(F.substring(h, 1, 34) == F.lit("0" * 34), small).otherwise(wide)
