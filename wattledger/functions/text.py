"""Text cleaning and normalisation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    when,
)

# Characters with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, [*range(0x1C), *range(0x20, 0x3001)]))
)
SPACE = r"\p{IsWhite_Space}"

# Values that represent true in the source feeds.
TRUTHY_VALUES = ("true", "1", "yes")

# Java lookbehind is code-point aware only if the pattern contains a character above U+FFFF.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"


def strip(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return _if_already_trimmed(column).otherwise(btrim(column, lit(WHITE_SPACE)))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def clean_text(column: str) -> Column:
    """Trim whitespace and convert blank strings to null."""
    return _if_already_trimmed(column).otherwise(
        empty_to_null(btrim(column, lit(WHITE_SPACE)))
    )


def all_non_blank(*columns: str) -> Column:
    """Check that no column is null or blank. As a filter, this is cheaper than cleaning them."""
    return expr(" AND ".join(f"`{column}` RLIKE r'[^{SPACE}]'" for column in columns))


def clean_kind(column: str) -> Column:
    """Normalise a vehicle kind by cleaning and lowercasing it."""
    return lower(clean_text(column))


def is_true_word(text: Column | str) -> Column:
    """Check whether the text is in `TRUTHY_VALUES`, ignoring case. Null input yields false."""
    return coalesce(lower(text).isin(*TRUTHY_VALUES), lit(False))


def slug(name: Column | str) -> Column:
    """Convert a name to the site's URL slug format: lowercase words joined by hyphens."""
    cleaned = regexp_replace(lower(name), rf"[^\p{{L}}\p{{N}}_{SPACE}-]", "")
    return btrim(regexp_replace(cleaned, f"[{SPACE}_]+", "-"), lit("-"))


def fold_name(name: Column | str) -> Column:
    """Lowercase a name and keep only alphanumeric characters, returning null if there are none."""
    return empty_to_null(regexp_replace(lower(name), r"[^\p{L}\p{N}]+", ""))


def whole_word_pattern(words: Iterable[str]) -> str:
    """Build a regex capturing any of the words when no letter, digit or underscore is adjacent."""
    return f"(?<!{_WORD_CHARACTER})({'|'.join(words)})(?!{_WORD_CHARACTER})"


def _if_already_trimmed(column: str) -> Column:
    """Return the text as is if both ends are visible ASCII. This is much cheaper than a trim."""
    boundary_exprs = f"`{column}`, substr(`{column}`, -1)"
    return when(
        expr(f"least({boundary_exprs}) >= '!' AND greatest({boundary_exprs}) < '~'"),
        col(column),
    )
