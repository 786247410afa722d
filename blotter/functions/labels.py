"""Label columns: parts of the day, descent codebook, weapon classes, age bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day over 24-hour HHMM values, inclusive ranges; lo > hi wraps
# around midnight (Night is 2100 and above, or 459 and below).
DAYPARTS: tuple[tuple[str, int, int], ...] = (
    ("Morning", 500, 1159),
    ("Afternoon", 1200, 1659),
    ("Evening", 1700, 2059),
    ("Night", 2100, 459),
)

# Victim descent codebook: one-letter code and its label. 'X' and any code not
# listed map to DESCENT_DEFAULT.
DESCENT_LABELS: dict[str, str] = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}
DESCENT_DEFAULT = "Unknown"

# Weapon codes 100-199 are firearms.
FIREARM_CODES = (100, 199)

# Victim age bands, inclusive bounds; the last band is open-ended.
AGE_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("1-17", 1, 17),
    ("18-29", 18, 29),
    ("30-44", 30, 44),
    ("45-64", 45, 64),
    ("65+", 65, None),
)


def _in_range(c: Column, lo: int, hi: int) -> Column:
    return (c >= lo) | (c <= hi) if lo > hi else c.between(lo, hi)


def bucket(c: Column, ranges: Sequence[tuple[str, int, int]], fallback: Column | None = None) -> Column:
    """Label a numeric column by the first matching inclusive range.

    Values outside every range get `fallback`, by default their own decimal
    text; a null value stays null.
    """
    if fallback is None:
        fallback = c.cast("string")
    expr = F
    for label, lo, hi in ranges:
        expr = expr.when(_in_range(c, lo, hi), F.lit(label))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(fallback))


def daypart(time_hhmm: Column, fallback: Column | None = None) -> Column:
    """Part of the day of an HHMM time; unmatched values keep their text unless `fallback` is given."""
    return bucket(time_hhmm, DAYPARTS, fallback)


def descent_label(code: Column) -> Column:
    """Readable descent label from the exact code text; unknown codes share one label."""
    mapping = F.create_map(*[F.lit(x) for kv in DESCENT_LABELS.items() for x in kv])
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(mapping, code), F.lit(DESCENT_DEFAULT))
    )


def is_firearm(weapon_code: Column) -> Column:
    return weapon_code.between(*FIREARM_CODES)


def weapon_class(weapon_code: Column) -> Column:
    """'firearm' for codes 100-199, 'other' for any other code, 'no_weapon' for null."""
    return (
        F.when(weapon_code.isNull(), F.lit("no_weapon"))
        .when(is_firearm(weapon_code), F.lit("firearm"))
        .otherwise(F.lit("other"))
    )


def age_band(age: Column) -> Column:
    expr = F
    for label, lo, hi in AGE_BANDS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))
