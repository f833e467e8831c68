"""Classify, normalize and rewrite stored SQL. Statements are treated as plain text, not parsed."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    upper,
    when,
)

from sensorloom.functions.text import (
    WHITESPACE,
    collapse_whitespace,
    is_blank,
    strip,
    trailing_run,
    whole_word,
)

# Chat SQL policy: keywords matched as whole words, injection patterns matched anywhere, and a length limit.
FORBIDDEN_KEYWORDS = (
    "DELETE",
    "DROP",
    "UPDATE",
    "INSERT",
    "ALTER",
    "TRUNCATE",
    "GRANT",
    "REVOKE",
    "CREATE",
    "EXECUTE",
    "EXEC",
    "REPLACE",
    "MERGE",
    "CALL",
    "RENAME",
)
INJECTION_PATTERNS = ("--", r"/\*", r"\*/", ";", "xp_", "sp_", "0x[0-9a-f]")
MAX_STATEMENT_LENGTH = 5000

# Coarser check: substrings rejected even inside an identifier, listed in reporting order.
FORBIDDEN_SUBSTRINGS = (
    "DROP",
    "DELETE",
    "INSERT",
    "UPDATE",
    "ALTER",
    "CREATE",
    "TRUNCATE",
    "EXEC",
    "EXECUTE",
)

_FORBIDDEN_KEYWORD_PATTERN = "(?iu)" + whole_word("|".join(FORBIDDEN_KEYWORDS))
_FENCED_SQL = f"(?isu)```{WHITESPACE}*+sql(.*?)```"
_PROSE_SQL = rf"(?isu)({whole_word('select')}.*?)(?:```|\z)"


def starts_with_select(sql: Column) -> Column:
    """Return whether ``sql`` starts with SELECT, ignoring case and leading whitespace."""
    return sql.rlike(rf"(?iu)\A{WHITESPACE}*+select")


def policy_verdict(sql: Column) -> Column:
    """Return the first chat policy rule that ``sql`` violates, or ``valid``."""
    return (
        when(is_blank(sql), "empty")
        .when(~starts_with_select(sql), "not_select")
        .when(sql.rlike(_FORBIDDEN_KEYWORD_PATTERN), "keyword")
        .when(sql.rlike("(?iu)" + "|".join(INJECTION_PATTERNS)), "injection")
        .when(length(sql) > MAX_STATEMENT_LENGTH, "too_long")
        .otherwise("valid")
    )


def first_forbidden_keyword(sql: Column) -> Column:
    """Return the earliest ``FORBIDDEN_KEYWORDS`` match in ``sql``, uppercased, or an empty string if there is none."""
    return upper(regexp_extract(sql, _FORBIDDEN_KEYWORD_PATTERN, 0))


def first_forbidden_fragment(sql: Column) -> Column:
    """Return the first entry of ``FORBIDDEN_SUBSTRINGS`` that occurs anywhere in ``sql``, or null."""
    upper_sql = upper(sql)
    return coalesce(
        *(
            when(upper_sql.contains(substring), substring)
            for substring in FORBIDDEN_SUBSTRINGS
        )
    )


def normalize(sql: Column) -> Column:
    """Lowercase ``sql`` and collapse its whitespace."""
    return collapse_whitespace(lower(sql))


def fingerprint(normalized_sql: Column) -> Column:
    """Return the result cache key for a normalized statement."""
    return concat(lit("query:"), sha2(normalized_sql, 256))


def sql_location(reply: Column) -> Column:
    """Classify where the SQL appears in a free-text reply: ``fence``, ``prose`` or ``none``."""
    return (
        when(reply.rlike(_FENCED_SQL), "fence")
        .when(reply.rlike(_PROSE_SQL), "prose")
        .otherwise("none")
    )


def extract_sql(reply: Column) -> Column:
    """Extract a reply's first fenced SQL block, falling back to the text from SELECT onward, then to an empty string."""
    fenced_sql = when(reply.rlike(_FENCED_SQL), regexp_extract(reply, _FENCED_SQL, 1))
    extracted_sql = coalesce(fenced_sql, regexp_extract(reply, _PROSE_SQL, 1), lit(""))
    return strip_terminator(extracted_sql)


def strip_terminator(sql: Column) -> Column:
    """Strip surrounding whitespace and trailing semicolons from ``sql``."""
    return strip(regexp_replace(strip(sql), trailing_run(";"), ""))


def replace_current_time(sql: Column, now: datetime) -> Column:
    """Replace current date and time functions in ``sql`` with literals for ``now``. String literals are unchanged."""
    outside_quotes = r"(?=(?:[^']*+'[^']*+')*+[^']*+\z)"
    empty_parens = r"\s*\(\s*\)"
    replacements = {
        f"{whole_word('now')}{empty_parens}|{whole_word('current_timestamp')}(?:{empty_parens})?": f"TIMESTAMP_NTZ '{now}'",
        f"{whole_word('current_date')}(?:{empty_parens})?": f"DATE '{now.date()}'",
    }
    for pattern, literal in replacements.items():
        sql = regexp_replace(sql, f"(?i)(?:{pattern}){outside_quotes}", literal)
    return sql
