"""Text keys and search predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug(name: Column) -> Column:
    """URL slug: lower case, apostrophes dropped, other runs of non [a-z0-9]
    turned into one dash, dashes trimmed at both ends. NULL stays NULL."""
    lowered = F.regexp_replace(F.lower(name), "['’]", "")
    dashed = F.regexp_replace(lowered, "[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, "^-+|-+$", "")


def name_key(name: Column) -> Column:
    """Loose name key: lower-cased ASCII letters and digits only."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]", "")


# Trailing platform tags removed from catalogue titles before searching
# third-party databases, e.g. "Game (PS4)" or "Game (Xbox Series X|S)".
PLATFORM_TAGS = [
    "Windows", "PC", "Xbox", "Xbox One", "Xbox Series X|S", "Xbox 360",
    "PS", "PS3", "PS4", "PS5", "PlayStation", "PlayStation <digit>",
]
_TAG_PATTERN = "|".join(
    t.replace("|", "\\|").replace(" <digit>", " [0-9]") for t in PLATFORM_TAGS)
_TRAILING_TAG = r"(?i)\s*\((?:" + _TAG_PATTERN + r")\)\s*$"
_STANDARD_EDITION = r"(?i)\s*-\s*(?:digital\s+)?standard\s+edition\s*$"
_SYMBOLS = "[®™©]"


def strip_symbols(name: Column) -> Column:
    """Remove the registered, trademark and copyright signs."""
    return F.regexp_replace(name, _SYMBOLS, "")


def trim_space(text: Column) -> Column:
    """Trim surrounding white space (not only blanks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def search_title(name: Column) -> Column:
    """Title used to search time-to-beat databases: symbols, a trailing
    platform tag and a trailing standard-edition suffix removed, in that order."""
    text = strip_symbols(name)
    text = F.regexp_replace(text, _TRAILING_TAG, "")
    text = F.regexp_replace(text, _STANDARD_EDITION, "")
    return trim_space(text)


def like_escape_free(pattern_text: str) -> str:
    """SQL LIKE pattern matching ``pattern_text`` anywhere; its own '%' and '_'
    keep acting as wildcards, a backslash is an ordinary character."""
    return "%" + pattern_text.replace("\\", "\\\\") + "%"


def ilike_anywhere(text: Column, needle: str) -> Column:
    """Case-insensitive LIKE '%needle%' (wildcards in needle stay active)."""
    return F.lower(text).like(like_escape_free(needle.lower()))


def contains_literal_ci(text: Column, needle: str) -> Column:
    """Literal, case-insensitive substring test ('%' and '_' are plain)."""
    return F.instr(F.lower(text), needle.lower()) > 0
