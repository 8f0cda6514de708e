"""Scalar helpers for keys, dates, stars, posts and check-in slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelens.functions.text import letters_only, trim_space

# A calendar date written year-month-day: four-digit year, one- or two-digit
# month and day. The pattern guards what the lenient parser would accept.
_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# A check-in slot key: decimal hour, one dash, decimal weekday.
_SLOT = r"^([0-9]+)-([0-9]+)$"


def city_key(col: Column) -> Column:
    """Remove every U+0020 space, then lower-case; accents stay."""
    return F.lower(F.replace(col, F.lit(" "), F.lit("")))


def parse_ymd(col: Column) -> Column:
    """Year-month-day text to a date; null unless it is a valid calendar date."""
    ok = F.coalesce(col.rlike(_YMD), F.lit(False))
    return F.when(ok, F.try_to_date(col, "yyyy-M-d"))


def round_stars(col: Column) -> Column:
    """Nearest whole star with halves rounding down: 2.5 -> 2, 3.51 -> 4."""
    return F.ceil(col - F.lit(0.5)).cast("double")


def sentiment_label(col: Column, threshold: float = 3.0) -> Column:
    """`good` at ``threshold`` stars or more, otherwise `bad`."""
    return F.when(col >= threshold, F.lit("good")).otherwise(F.lit("bad"))


def categories_text(col: Column) -> Column:
    """Categories joined with commas, no spaces added; null stays null."""
    return F.array_join(col, ",")


def is_restaurant(categories: Column, category: str = "Restaurants",
                  exact: bool = False) -> Column:
    """Case-sensitive substring test on the joined categories.

    No category contains a comma, so a substring of the comma-joined text is
    a substring of one element. ``exact`` requires an element equal to it.
    """
    if exact:
        test = F.array_contains(categories, category)
    else:
        test = F.exists(categories, lambda c: c.contains(category))
    return F.coalesce(test, F.lit(False))


def post_review_text(line: Column) -> Column:
    """Text before the first `#` (the whole line when there is none)."""
    return F.substring_index(line, "#", 1)


def post_mention(line: Column) -> Column:
    """Trimmed text between the first and the next `#`; null without `#`."""
    after = F.substr(line, F.instr(line, "#") + 1)
    return F.when(F.instr(line, "#") > 0, trim_space(F.substring_index(after, "#", 1)))


def post_clean_text(line: Column) -> Column:
    return letters_only(post_review_text(line))


def slot_hour(key: Column) -> Column:
    """Hour of a valid `H-D` slot key, else null."""
    return _slot_part(key, 1, 23)


def slot_day(key: Column) -> Column:
    """Weekday (0 = Sunday) of a valid `H-D` slot key, else null."""
    return _slot_part(key, 2, 6)


def _slot_part(key: Column, group: int, upper: int) -> Column:
    matched = F.coalesce(key.rlike(_SLOT), F.lit(False))
    value = F.regexp_extract(key, _SLOT, group).try_cast("int")
    return F.when(matched & value.between(0, upper), value)


def valid_slot(key: Column) -> Column:
    return slot_hour(key).isNotNull() & slot_day(key).isNotNull()
