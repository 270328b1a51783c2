"""Text clean-up rules used by validation and contact normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, plus the byte-order mark U+FEFF.
_WS = r"[\p{IsWhite_Space}\x{FEFF}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"
_ANY_WS = rf"{_WS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (Spark's ``trim`` strips only spaces)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def is_blank(c: Column | str) -> Column:
    """True when null or only white space."""
    return _col(c).isNull() | (utrim(c) == F.lit(""))


def is_missing_text(c: Column | str) -> Column:
    """True when null or the empty string (white space counts as present)."""
    return _col(c).isNull() | (_col(c) == F.lit(""))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units; characters outside the basic plane count twice."""
    return (F.octet_length(F.encode(_col(c), "UTF-16LE")) / F.lit(2)).cast("bigint")


def normalize_phone(c: Column | str) -> Column:
    """International form of a Kenyan phone number.

    White space is removed anywhere; a leading ``0`` becomes ``+254``; a leading ``254``
    gains a ``+``; anything else without a ``+`` gains one. Other characters are kept, and
    the rule is idempotent.
    """
    compact = F.regexp_replace(_col(c), _ANY_WS, "")
    return (
        F.when(compact.startswith("0"), F.concat(F.lit("+254"), F.substring(compact, 2, 1 << 30)))
        .when(compact.startswith("+"), compact)
        .otherwise(F.concat(F.lit("+"), compact))
    )


def closest_value(c: Column | str, allowed: tuple[str, ...]) -> Column:
    """The allowed value that equals the text when only letters and digits count and case doesn't, else null."""
    def bare(text: Column) -> Column:
        return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""))

    return F.coalesce(*[F.when(bare(_col(c)) == bare(F.lit(value)), F.lit(value)) for value in allowed])


def json_kind(parsed: Column, key: str) -> Column:
    """Type of a key's value in a parsed JSON object, e.g. ``STRING`` or ``DECIMAL(3,1)``; null when absent."""
    return F.schema_of_variant(F.try_variant_get(parsed, f"$.{key}", "variant"))
