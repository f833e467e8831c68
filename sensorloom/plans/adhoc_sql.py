"""Validate and run ad hoc Spark SQL SELECT statements from analysts."""

import json
import logging
import re
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from sensorloom.scratch import materialize
from sensorloom.tables import ANALYST_TABLES, Table

log = logging.getLogger(__name__)

# Functions and plan nodes that let a query execute arbitrary code or construct identifiers dynamically.
_JAVA_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")
_UNSAFE_PLAN_NODES = ("ScriptTransformation", "WithUnresolvedIdentifier")
# Matches a quoted string or identifier, a comment, or an unquoted word (group 1).
_SQL_TOKEN_PATTERN = re.compile(
    r"""(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(\w+)"""
)


class RefusedStatement(ValueError):
    """Raised when a statement is not a single safe query over the allowed tables. ``condition`` is the error code."""

    def __init__(self, condition: str, message: str):
        super().__init__(message)
        self.condition = condition


@dataclass(frozen=True)
class QueryResult:
    rows: DataFrame
    row_count: int
    seconds: float


def register_views(read_table: Callable[[Table], DataFrame]) -> None:
    """Register devices, sensor_logs, daily_stats and alerts as temp views, using a reader like ``warehouse.read``."""
    for table in ANALYST_TABLES:
        read_table(table).createOrReplaceTempView(table.name)


def select(spark: SparkSession, statement: str) -> DataFrame:
    """Validate ``statement`` and return its result as a lazy DataFrame.

    ``spark.sql`` executes commands eagerly, so the statement must first pass Spark's query-only
    parser, and its parsed plan may reference only the allowed tables.
    """
    query, plan = _parse_statement(spark, quote_non_ascii_identifiers(statement))
    _validate_plan(plan, frozenset(table.name for table in ANALYST_TABLES))
    return spark.sql(query)


def quote_non_ascii_identifiers(statement: str) -> str:
    """Wrap identifiers that contain non-ASCII characters in backticks, as Spark requires."""
    return _SQL_TOKEN_PATTERN.sub(
        lambda match: match[0] if (match[1] or "").isascii() else f"`{match[0]}`",
        statement,
    )


def run_select(spark: SparkSession, statement: str) -> QueryResult:
    """Execute ``statement`` once and materialize the result in shared storage without collecting it to the driver."""
    start_time = time.monotonic()
    df = materialize(select(spark, statement))
    result = QueryResult(df, df.count(), time.monotonic() - start_time)
    log.info("The statement gave %d rows in %.3f s.", result.row_count, result.seconds)
    return result


def _parse_statement(spark: SparkSession, statement: str) -> tuple[str, JavaObject]:
    """Return the query, stripped of trailing semicolons and any comments among them, and its logical plan."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parsePlan(statement)
    except ParseException as error:
        raise RefusedStatement(
            error.getCondition(), f"Not one valid statement: {error.getMessage()}"
        ) from None
    for end in reversed([match.start() for match in re.finditer(r";|\Z", statement)]):
        with suppress(ParseException):
            return statement[:end], parser.parseQuery(statement[:end])
    raise RefusedStatement("NOT_A_QUERY", "Only a SELECT statement may run.")


def _validate_plan(node: JavaObject, allowed_tables: frozenset[str]) -> None:
    node_type = node.nodeName()
    if node_type == "UnresolvedRelation":
        first_part, *extra_parts = _iter_scala_seq(node.multipartIdentifier())
        if extra_parts or first_part.lower() not in allowed_tables:
            raise RefusedStatement(
                "FOREIGN_TABLE",
                f"{node.name()} is none of {', '.join(sorted(allowed_tables))}.",
            )
    elif node_type == "UnresolvedWith":
        for cte in _iter_scala_seq(node.cteRelations()):
            allowed_with_cte = allowed_tables | {cte._1().lower()}
            _validate_plan(
                cte._2(), allowed_with_cte if node.allowRecursion() else allowed_tables
            )
            allowed_tables = allowed_with_cte
    windows = (
        _iter_scala_seq(node.windowDefinitions().values().toSeq())
        if node_type == "WithWindowDefinition"
        else ()
    )
    window_parts = [part for window in windows for part in json.loads(window.toJSON())]
    expr_parts = [
        part
        for expression in _iter_scala_seq(node.expressions())
        for part in json.loads(expression.toJSON())
    ]
    if any(map(_can_execute_code, [{"class": node_type}, *expr_parts, *window_parts])):
        raise RefusedStatement(
            "RUNS_CODE",
            "A statement may not call Java methods or scripts, or compute names.",
        )
    if any("plan" in part for part in window_parts):
        raise RefusedStatement(
            "SUBQUERY_IN_WINDOW", "A named window may not hold a subquery."
        )
    for child in (
        *_iter_scala_seq(node.children()),
        *_iter_scala_seq(node.subqueries()),
    ):
        _validate_plan(child, allowed_tables)


def _can_execute_code(part: dict) -> bool:
    is_function_call = part["class"].endswith("UnresolvedFunction")
    names = re.findall(r"\w+", part["nameParts"].lower()) if is_function_call else []
    return part["class"].endswith(_UNSAFE_PLAN_NODES) or any(
        name in _JAVA_REFLECTION_FUNCTIONS for name in names
    )


def _iter_scala_seq(sequence: JavaObject) -> Iterator:
    return (sequence.apply(index) for index in range(sequence.size()))
