"""Scalar column expressions used throughout the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquastat.config import CLASS_ORDER, WATERBODY_TYPES

# Day-first sampling dates as laboratories deliver them, then ISO dates.
DATE_FORMATS = ["d-M-yyyy", "d/M/yyyy", "yyyy-MM-dd"]

# A finite decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

QUALITY_CLASSES = ["Excellent", "Good", "Fair", "Marginal", "Poor"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stripped(c) -> Column:
    """The text without outer white space of any kind; trim() takes off spaces only."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_day_first(c) -> Column:
    """Sampling day: d-m-yyyy or d/m/yyyy first, else yyyy-mm-dd.

    Empty text, junk and impossible days (31 February, month 13) give null.
    """
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in DATE_FORMATS])


def nan_to_null(c) -> Column:
    """NaN becomes null, so that averages and comparisons skip it."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def _match_names(c, names) -> Column:
    key = F.lower(_stripped(c))
    out = F.lit(None).cast("string")
    for name in reversed(names):
        out = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def normalise_waterbody(c) -> Column:
    """Trimmed, case-insensitive match to River, Lake, Coastal or Transitional."""
    return _match_names(c, WATERBODY_TYPES)


def normalise_category(c) -> Column:
    """Trimmed, case-insensitive match to the five quality classes."""
    return _match_names(c, QUALITY_CLASSES)


def read_number(c) -> Column:
    """Text to double when, trimmed, it is a finite decimal number; else null."""
    t = _stripped(c)
    number = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def normalise_name(c) -> Column:
    """Place-name key: lower case, outer white space removed, runs collapsed."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def place_query_last(c) -> Column:
    """Place text after the last comma of a station key.

    Deletes every underscore followed by three or more digits, keeps the text
    after the last comma, deletes parenthesised parts, collapses white space.
    """
    s = F.regexp_replace(_col(c), r"_[0-9]{3,}", "")
    s = F.substring_index(s, ",", -1)
    s = F.regexp_replace(s, r"\([^)]*\)", "")
    return F.trim(F.regexp_replace(s, r"\s+", " "))


def place_query_first(c) -> Column:
    """Place text after the first comma of a station key.

    Keeps the trimmed text after the first comma, deletes one trailing
    underscore-digits run, turns parentheses and underscores into spaces and
    collapses white space; the parenthesised words are kept.
    """
    c = _col(c)
    s = F.trim(F.when(F.instr(c, ",") > 0, F.substring(c, F.instr(c, ",") + 1, 1 << 30)).otherwise(c))
    s = F.regexp_replace(s, r"_[0-9]+$", "")
    s = F.regexp_replace(s, r"[()_]", " ")
    return F.trim(F.regexp_replace(s, r"\s+", " "))


def row_hash(key, seed: int) -> Column:
    """Seeded pseudo-random order key: md5 of 'seed:key' as hex text.

    Ordering rows by it gives a shuffle that depends only on the seed and the
    key, never on partitioning or the run.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))


def top_class_index(probs) -> Column:
    """0-based position of the first largest value of a probability array."""
    p = _col(probs)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def class_at(index) -> Column:
    """Class name at a 0-based position of the alphabetical class order."""
    return F.element_at(F.array(*[F.lit(n) for n in CLASS_ORDER]), _col(index) + 1)


def top_class_name(probs) -> Column:
    return class_at(top_class_index(probs))


def short_label(c, width: int | None = None) -> Column:
    """Display label: drops a unit suffix such as ' (mg/l)', or cuts at `width` with an ellipsis."""
    c = _col(c)
    if width is None:
        return F.substring_index(c, " (", 1)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)
