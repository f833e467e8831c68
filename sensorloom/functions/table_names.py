"""Extract the names of the tables that stored SQL reads or modifies.

This is regex matching for auditing, not a parser: it tolerates malformed statements and other dialects, and must
not be used for access control. Each parenthesized group, innermost first, is replaced with a mask that encodes the
tables it references. As a result, a CTE name shadows a table only where that CTE is in scope.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    concat,
    flatten,
    floor,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    sqrt,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from sensorloom.functions.text import collapse_whitespace, whole_word

# Masks and quoted identifiers are encoded as uppercase hex, so no pattern can match a keyword or parenthesis in them.
_MASK_PATTERN = "§[0-9A-F:]*+§"
_MASKED_NAME_PATTERN = ":([0-9A-F]++)(?=[:§])"
_IDENTIFIER_PATTERN = r'(?:"[0-9A-F]*+"|[\p{L}_][\p{L}\p{M}\p{N}_$]*+)'
_QUALIFIED_NAME_PATTERN = rf"({_IDENTIFIER_PATTERN}(?: ?\. ?{_IDENTIFIER_PATTERN})*+)"

_QUOTED_NAME_PATTERN = r'"[^"]*+"|`[^`]*+`'
_QUOTED_OR_COMMENT_PATTERN = (
    rf"(?s)({_QUOTED_NAME_PATTERN})|'[^']*+'?|--[^\n]*+|/\*.*?(?:\*/|\z)"
)
_INNERMOST_PARENS_PATTERN = r"\([^()]*+\)"
_CLAUSE_END_PATTERN = whole_word(
    "where|group|having|window|order|limit|offset|fetch|union|intersect|except|returning"
)
_FROM_CLAUSE_PATTERN = rf"(?<!is distinct )(?<!not distinct ){whole_word('from')}(.*?)(?={_CLAUSE_END_PATTERN}|\z)"
# These only generate rows from their arguments. Other functions in a FROM clause may read data, so count as tables.
_TABLE_FUNCTION_PATTERN = (
    "generate_series|unnest|jsonb?_(?:each|array_elements)(?:_text)?"
)
_NON_TABLE_PATTERN = rf"{whole_word('select|with|values|table|lateral|only')}|(?:{_TABLE_FUNCTION_PATTERN}) ?§"
_FROM_ITEM_PATTERN = rf"(?:\A|,|{whole_word('join')}) *+(?:(?:lateral|only) ++)?(?!{_NON_TABLE_PATTERN}){_QUALIFIED_NAME_PATTERN}"
_PARENTHESIZED_TABLE_PATTERN = rf"{whole_word('from|join')} ?\([ (]*+(?!{_NON_TABLE_PATTERN})(?={_QUALIFIED_NAME_PATTERN} ?(?:\)|{whole_word('as')}))"
_TARGET_TABLE_PATTERN = rf"(?<!for ){whole_word('into|update|table')} (?:if (?:not )?exists )?{_QUALIFIED_NAME_PATTERN}"
_WITH_RECURSIVE_PATTERN = whole_word("with recursive")
_CTE_BODY_PATTERN = rf"as (?:not )?(?:materialized )?({_MASK_PATTERN})"
_CTE_DEFINITION_PATTERN = rf"(?:{_WITH_RECURSIVE_PATTERN}|{whole_word('with')}|,) ?{_QUALIFIED_NAME_PATTERN} ?(?:{_MASK_PATTERN} ?)?{_CTE_BODY_PATTERN}"


def strip_comments_and_literals(sql: Column) -> Column:
    """Lowercase ``sql``, remove comments and string literals, and normalize whitespace."""
    stripped_sql = regexp_replace(lower(sql), _QUOTED_OR_COMMENT_PATTERN, " $1 ")
    return collapse_whitespace(replace(stripped_sql, lit("("), lit(" (")))


def tables_named(stripped_sql: Column) -> Column:
    """Return the sorted, distinct table names in ``strip_comments_and_literals`` output, at any subquery depth."""

    def mask_group(token: Column) -> Column:
        encoded_names = transform(
            _extract_scope_tables(_strip_delimiters(token)),
            lambda name: concat(lit(":"), F.hex(name)),
        )
        mask = concat(lit("§"), array_join(encoded_names, ""), lit("§"))
        return when(token.startswith("(") & token.endswith(")"), mask).otherwise(token)

    def mask_innermost_groups(text: Column, _: Column) -> Column:
        tokens = regexp_extract_all(
            text, lit(rf"{_INNERMOST_PARENS_PATTERN}|[^(]++|\("), 0
        )
        return when(
            text.rlike(_INNERMOST_PARENS_PATTERN),
            array_join(transform(tokens, mask_group), ""),
        ).otherwise(text)

    def run_masking_batch(text: Column, _: Column) -> Column:
        return when(
            text.rlike(_INNERMOST_PARENS_PATTERN),
            aggregate(iterations, text, mask_innermost_groups),
        ).otherwise(text)

    # Iterate in batches that are skipped once no groups remain, so many sibling groups cause few no-op iterations.
    iterations = sequence(lit(0), floor(sqrt(regexp_count(stripped_sql, lit(r"\(")))))
    prepared_sql = regexp_replace(
        _encode_quoted_names(stripped_sql),
        _PARENTHESIZED_TABLE_PATTERN,
        "$0select from ",
    )
    return array_sort(
        aggregate(iterations, prepared_sql, run_masking_batch, _extract_scope_tables)
    )


def _extract_scope_tables(scope: Column) -> Column:
    """Return the tables referenced in SQL text whose parenthesized groups are all masked."""

    def extract_statement_tables(statement: Column) -> Column:
        cte_names = _extract_names(statement, _CTE_DEFINITION_PATTERN)

        def extract_cte_tables(body: Column, index: Column) -> Column:
            visible_ctes = when(
                statement.rlike(_WITH_RECURSIVE_PATTERN), cte_names
            ).otherwise(F.slice(cte_names, 1, index))
            return array_except(_extract_masked_names(body), visible_ctes)

        # A FROM without SELECT, DELETE or UPDATE belongs to a function such as EXTRACT.
        has_dml_keyword = statement.rlike(whole_word("select|delete|update"))
        from_clauses = (
            when(
                has_dml_keyword,
                array_join(
                    regexp_extract_all(statement, lit(_FROM_CLAUSE_PATTERN)), ","
                ),
            )
            .when(statement.rlike(whole_word("join")), statement)
            .otherwise("")
        )
        nested_tables = _extract_masked_names(
            regexp_replace(statement, _CTE_DEFINITION_PATTERN, "")
        )
        referenced_tables = array_except(
            concat(
                _extract_names(from_clauses, _FROM_ITEM_PATTERN),
                _extract_names(statement, _TARGET_TABLE_PATTERN),
                nested_tables,
            ),
            cte_names,
        )
        cte_bodies = regexp_extract_all(statement, lit(_CTE_DEFINITION_PATTERN), 2)
        return concat(
            referenced_tables, flatten(transform(cte_bodies, extract_cte_tables))
        )

    return array_distinct(
        flatten(transform(split(scope, ";"), extract_statement_tables))
    )


def _encode_quoted_names(stripped_sql: Column) -> Column:
    """Hex-encode quoted identifiers and replace mask delimiter characters in the remaining text."""

    def encode_token(token: Column) -> Column:
        hex_encoded = concat(lit('"'), F.hex(_strip_delimiters(token)), lit('"'))
        return when(token.rlike(r'\A["`]'), hex_encoded).otherwise(
            translate(token, "§:", "??")
        )

    return array_join(
        transform(
            regexp_extract_all(
                stripped_sql, lit(rf'{_QUOTED_NAME_PATTERN}|[^"`]++'), 0
            ),
            encode_token,
        ),
        "",
    )


def _extract_names(text: Column, pattern: str) -> Column:
    def decode_name(name: Column) -> Column:
        parts = split(replace(name, lit(" ")), '"')
        return array_join(
            transform(
                parts,
                lambda part, i: when(i % 2 == 0, part).otherwise(_decode_hex(part)),
            ),
            "",
        )

    return transform(regexp_extract_all(text, lit(pattern)), decode_name)


def _extract_masked_names(text: Column) -> Column:
    return transform(regexp_extract_all(text, lit(_MASKED_NAME_PATTERN)), _decode_hex)


def _decode_hex(digits: Column) -> Column:
    return unhex(digits).cast("string")


def _strip_delimiters(text: Column) -> Column:
    return substring(text, 2, length(text) - 2)
