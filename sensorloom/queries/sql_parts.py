"""DuckDB SQL fragments shared by multiple queries."""

NOW_SQL = "TIMESTAMP '2024-01-30 18:00:00'"

_PRECISIONS = {"temperature": 5, "humidity": 5, "pressure": 7, "battery_level": 5}

MEASURE_NAMES = tuple(_PRECISIONS)
VALUE_NAMES = (*MEASURE_NAMES, "signal_strength", "status")
STATISTIC_NAMES = (
    *(f"{agg}_{name}" for name in _PRECISIONS for agg in ("avg", "min", "max")),
    "record_count",
)
VIEW_STATISTIC_NAMES = STATISTIC_NAMES[:10]

MEASURES_SQL = ", ".join(MEASURE_NAMES)
VALUES_SQL = ", ".join(VALUE_NAMES)
FIGURES_SQL = ", ".join(STATISTIC_NAMES)


def expand_template(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def mean_sql(column: str) -> str:
    """Return SQL for the unrounded mean of a decimal column."""
    return f"sum({column})::DOUBLE / count({column})"


def daily_statistics_sql(readings_relation: str) -> str:
    """Return SQL that aggregates readings per device and day.

    Means are rounded to two decimal places with integer arithmetic, so ties round exactly.
    """
    aggregations = ", ".join(
        f"""(sign(sum({name})) * ((2 * abs((sum({name}) * 100)::BIGINT) + count({name})) // (2 * count({name})))
             * 0.01)::DECIMAL({precision}, 2) AS avg_{name}, min({name}) AS min_{name}, max({name}) AS max_{name}"""
        for name, precision in _PRECISIONS.items()
    )
    return f"""SELECT device_id, reading_ts::DATE AS stat_date, {aggregations}, count(*)::INT AS record_count
               FROM {readings_relation} GROUP BY ALL"""


def json_object_sql(column: str) -> str:
    """Return SQL that yields ``column`` if it holds a valid JSON object, otherwise null.

    DuckDB's parser accepts NaN and trailing commas, so these are rejected explicitly.
    """
    strings_masked = rf"""regexp_replace({column}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_strict = rf"NOT regexp_matches({strings_masked}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"CASE WHEN try(json_type({column})) = 'OBJECT' AND {is_strict} THEN {column} END"


def json_string_sql(field: str) -> str:
    """Return SQL that extracts ``field`` from the JSON column ``doc``, or null if it is not a string."""
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END"


def json_integer_sql(field: str) -> str:
    """Return SQL that extracts ``field`` from the JSON column ``doc``, or null if it is not an integer."""
    return f"CASE WHEN json_type(doc, '$.{field}') LIKE '%BIGINT' THEN try_cast(doc ->> '$.{field}' AS BIGINT) END"


def json_number_sql(field: str) -> str:
    """Return SQL that extracts ``field`` from the JSON column ``doc``, or null if it is not a number."""
    numeric_types = "('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN json_type(doc, '$.{field}') IN {numeric_types} THEN (doc ->> '$.{field}')::DOUBLE END"
