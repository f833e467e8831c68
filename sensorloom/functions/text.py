"""Unicode-aware whitespace and word-boundary helpers, and prompt sanitization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    nullif,
    regexp_replace,
    substring,
    trim,
)

WHITESPACE = r"\p{IsWhite_Space}"

# U+10400 is already in \p{L}. Listing it makes Java's lookbehind use code points instead of UTF-16 code units.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010400]"

MAX_PROMPT_LENGTH = 1000
_CONTROL_CHARACTERS = r"[\x00-\x1F\x7F-\x9F]+"


def whole_word(pattern: str) -> str:
    """Wrap ``pattern`` so that it matches only when not adjacent to a letter, digit or underscore."""
    return f"(?<!{WORD_CHARACTER})(?:{pattern})(?!{WORD_CHARACTER})"


def trailing_run(char_pattern: str) -> str:
    """Build a regex for a trailing run of ``char_pattern``. Matching takes linear time on any input."""
    return rf"(?<!{char_pattern}){char_pattern}++\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{WHITESPACE}++|{trailing_run(WHITESPACE)}", "")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(f"[^{WHITESPACE}]")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    return trim(regexp_replace(text, f"{WHITESPACE}+", " "))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip_control_characters(text: Column) -> Column:
    """Remove control characters. Tabs and line breaks are removed too, not replaced with spaces."""
    return regexp_replace(text, _CONTROL_CHARACTERS, "")


def clean_prompt(text: Column) -> Column:
    """Sanitize a prompt for the assistant: remove control characters, truncate, then strip whitespace."""
    return strip(substring(strip_control_characters(text), 1, MAX_PROMPT_LENGTH))


def prompt_cache_key(cleaned_prompt: Column) -> Column:
    """Build the response cache key for a cleaned prompt."""
    return concat(lit("sql_cache:"), md5(cleaned_prompt))
