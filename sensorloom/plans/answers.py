"""Answer stored questions in batch.

Duplicate questions share one SQL statement, and statements that differ only in a filter literal share one template,
which runs once as a lateral join against the requested values. The cost therefore scales with the number of distinct
templates, each of which Spark has to plan, rather than with the number of questions or devices.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from sensorloom.operators import answers, chat_audit
from sensorloom.operators.keyed import union_all
from sensorloom.operators.skew import skew_safe_join
from sensorloom.plans.adhoc_sql import (
    RefusedStatement,
    register_views,
    select,
    quote_non_ascii_identifiers,
)
from sensorloom.scratch import materialize
from sensorloom.sources.warehouse import Transaction, Warehouse
from sensorloom.tables import ANSWER_ROWS, ANSWER_RUNS, ANSWERS

_RUNS_PER_JOB = 32
_STATEMENTS_VIEW = "asked_statements"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class _TemplateRun:
    """A query template with either its result rows and suggested chart, or the error that prevents it from running."""

    template: str
    rows: DataFrame | None
    outcome: dict[str, str]


def answer_questions(
    warehouse: Warehouse,
    messages: DataFrame,
    now: datetime,
    model: answers.Model | None = None,
) -> DataFrame:
    """Write and return the ``answers`` table, one row per question. Full results are written to ``answer_rows``.

    Questions reuse cached SQL from the assistant's earlier replies. ``model`` generates SQL for cache misses;
    without a model, those questions stay unanswered. A failing statement does not abort the others.
    """
    register_views(warehouse.read)
    questions = chat_audit.clean_prompts(messages)
    statements = answers.get_cached_statements(messages)
    if model is not None:
        cache_misses = (
            questions.select("cache_key", "clean_text")
            .distinct()
            .join(statements, "cache_key", "left_anti")
        )
        statements = statements.unionByName(
            answers.generate_statements(cache_misses, model)
        )
    validated = materialize(answers.validate_statements(statements, now))

    with warehouse.transaction() as transaction:
        transaction.clear(ANSWER_ROWS, ANSWER_RUNS)
        for runs in batched(
            _iter_template_runs(validated.filter(col("refusal").isNull())),
            _RUNS_PER_JOB,
        ):
            outcomes = pa.Table.from_pylist(
                _write_run_results(transaction, runs), pa.schema(ANSWER_RUNS.types)
            )
            transaction.append(ANSWER_RUNS, warehouse.spark.createDataFrame(outcomes))

        counts = transaction.read(ANSWER_ROWS).groupBy("statement_id").count()
        results = validated.join(
            transaction.read(ANSWER_RUNS), "template", "left"
        ).join(counts, "statement_id", "left")
        status = (
            when(col("chart_type").isNotNull(), "answered")
            .when(col("error").isNotNull(), "failed")
            .when(col("refusal") != "empty", "refused")
            .otherwise("no_sql")
        )
        summary = {
            "status": status,
            "reason": coalesce("error", when(status == "refused", col("refusal"))),
            "row_count": when(status == "answered", zeroifnull("count")),
        }
        transaction.replace(
            ANSWERS,
            skew_safe_join(questions, results, ["cache_key"]).withColumns(summary),
        )
    return warehouse.read(ANSWERS)


def _iter_template_runs(valid_statements: DataFrame) -> Iterator[_TemplateRun]:
    statements = valid_statements.select(
        "template", "statement_id", "runnable", answers.FILTER_VALUE_COLUMN
    ).distinct()
    materialize(statements).createOrReplaceTempView(_STATEMENTS_VIEW)
    example = F.min(struct("statement_id", "runnable")).alias("example")
    templates = statements.groupBy("template").agg(
        example, count("*").alias("statements")
    )
    for template_row in templates.select(
        "template", "statements", "example.*"
    ).toLocalIterator():
        try:
            yield _prepare_run(statements, template_row)
        except (PySparkException, RefusedStatement) as error:
            yield _TemplateRun(
                template_row.template, None, {"error": _describe_error(error)}
            )


def _prepare_run(statements: DataFrame, template_row: Row) -> _TemplateRun:
    example_df = select(statements.sparkSession, template_row.runnable)
    if template_row.statements == 1:
        df = example_df.select(
            lit(template_row.statement_id).alias("statement_id"),
            struct("*").alias("answer"),
        )
    else:
        df = statements.sparkSession.sql(
            f"""SELECT asked.statement_id, struct(answer.*) AS answer
                FROM (SELECT statement_id, {answers.FILTER_VALUE_COLUMN} FROM {_STATEMENTS_VIEW} WHERE template = :template) asked,
                     LATERAL ({quote_non_ascii_identifiers(template_row.template)}) answer""",
            {"template": template_row.template},
        )
    json_df = df.select(
        "statement_id", to_json("answer", _JSON_OPTIONS).alias("row_json")
    )
    return _TemplateRun(
        template_row.template, json_df, answers.suggest_chart(example_df.schema)
    )


def _write_run_results(
    transaction: Transaction, runs: Sequence[_TemplateRun]
) -> list[dict[str, str]]:
    """Write the results of ``runs`` in one Spark job. On failure, bisect the batch to isolate the failing statement."""
    try:
        if results := [run.rows for run in runs if run.rows is not None]:
            transaction.append(ANSWER_ROWS, union_all(*results))
        return [{"template": run.template, **run.outcome} for run in runs]
    except PySparkException as error:
        if len(runs) == 1:
            return [{"template": runs[0].template, "error": _describe_error(error)}]
        return _write_run_results(
            transaction, runs[: len(runs) // 2]
        ) + _write_run_results(transaction, runs[len(runs) // 2 :])


def _describe_error(error: PySparkException | RefusedStatement) -> str:
    condition = (
        error.getCondition() if isinstance(error, PySparkException) else error.condition
    )
    return condition or type(error).__name__
