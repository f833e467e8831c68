"""Test column expressions against Python's parsers. All inputs are synthetic; some are intentionally malformed."""

import csv
import io
import json
import random
import uuid
from datetime import datetime
from decimal import Decimal

import pytest
import regex
from pyspark.sql.functions import col, lit

from sensorloom.functions import (
    csv_cells,
    ids,
    json_objects,
    means,
    numbers,
    sql_text,
    table_names,
    text,
    times,
)
from sensorloom.functions.topic_filter import matches_filter
from tests.support import dicts, frame, session_settings


def evaluate(spark, column_fn, values, sql_type="string"):
    df = frame(
        spark,
        f"id int, value {sql_type}",
        [{"id": n, "value": value} for n, value in enumerate(values)],
    )
    return [
        row["result"]
        for row in dicts(df.select("id", column_fn(col("value")).alias("result")), "id")
    ]


def assert_maps(spark, column_fn, cases, sql_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, sql_type))) == cases


def random_texts(tokens, count=2000, max_tokens=8):
    rng = random.Random(4)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(max_tokens + 1)))
        for _ in range(count)
    ]


def parse_strict_json(source):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(source, parse_constant=reject_constant)]
    except ValueError:
        return []


def test_json_validation_requires_single_complete_value(spark):
    tokens = [
        "{}",
        '{"a":1}',
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"b"',
        "1",
        " ",
        "\n",
        "null",
        "NaN",
        "x",
        "'c'",
    ]
    sources = [
        *random_texts(tokens, 4000, 5),
        '{"a":01}',
        '{"a":"\t"}',
        '{"a":1,}',
        "\ufeff{}",
        "{},0]",
    ]
    parsed = [parse_strict_json(source) for source in sources]
    assert evaluate(spark, json_objects.is_json, sources) == [
        bool(value) for value in parsed
    ]

    df = frame(
        spark,
        "id int, source string",
        [{"id": n, "source": s} for n, s in enumerate(sources)],
    )
    objects_df = (
        json_objects.with_json_members(df, col("source"), ["a"])
        .filter("members IS NOT NULL")
        .select("id")
    )
    expected = [
        n for n, value in enumerate(parsed) if value and isinstance(value[0], dict)
    ]
    assert [row["id"] for row in dicts(objects_df, "id")] == expected


def test_set_member_preserves_other_members(spark):
    sources = [
        "{}",
        " { } ",
        '{"a": [1e400, {"k": null}]}',
        '{"k": 1, "b": null}',
        '{"\\u006b": 1}',
        '\n{"x": "{"}',
    ]
    results = evaluate(
        spark,
        lambda source: json_objects.set_member(source, "k", lit('a/"é"')),
        sources[:2],
    )
    assert [json.loads(result) for result in results] == [{"k": 'a/"é"'}] * 2
    results = evaluate(
        spark,
        lambda source: json_objects.set_member(source, "k", lit("new")),
        sources[3:],
    )
    assert [json.loads(result) for result in results] == [
        {**json.loads(source), "k": "new"} for source in sources[3:]
    ]
    [result] = evaluate(
        spark,
        lambda source: json_objects.set_member(source, "topic", lit("new")),
        [sources[2]],
    )
    assert json.loads(result) == {**json.loads(sources[2]), "topic": "new"}


def test_parse_decimal_is_strict_and_rounds_without_float_error(spark):
    cases = {
        "2.675": Decimal("2.68"),
        " -2.675\xa0": Decimal("-2.68"),
        "2.67499999999999999999": Decimal("2.67"),
        "4.55e1": Decimal("45.50"),
        "+.5": Decimal("0.50"),
        "7.": Decimal("7.00"),
        "1e-999999999": Decimal("0.00"),
        "0e999": Decimal("0.00"),
        **dict.fromkeys(
            [
                "999.995",
                "1e999999999",
                "72F",
                "5d",
                "NaN",
                "inf",
                "1,5",
                "1_0",
                "0x1",
                "",
                ".",
            ]
        ),
    }
    assert_maps(
        spark, lambda value: numbers.parse_decimal(value, "decimal(5,2)"), cases
    )


def test_parse_iso_time_rejects_partial_or_invalid_timestamps(spark):
    cases = {
        "2024-01-15": datetime(2024, 1, 15),
        "2024-01-15T10:00:00+07:00": datetime(2024, 1, 15, 10),
        "2024-01-15 10:00:00.25Z": datetime(2024, 1, 15, 10, 0, 0, 250000),
        "2024-02-29T23:59": datetime(2024, 2, 29, 23, 59),
        **dict.fromkeys(
            [
                "2024",
                "2024-01",
                "2023-02-29",
                "2024-1-5",
                "2024-01-15T24:00:00",
                "2024-01-15T",
                "",
            ]
        ),
        **dict.fromkeys(
            [
                "0000-01-01",
                "2024-01-15\n",
                " 2024-01-15",
                "2024-01-15T10:00:00 noon",
                "now",
            ]
        ),
    }
    assert_maps(spark, times.parse_iso_time, cases)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_ts = datetime(2024, 3, 10, 2, 30, 0, 120000)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        iso_cases = {
            gap_ts: "2024-03-10T02:30:00.120000",
            datetime(1970, 1, 1): "1970-01-01T00:00:00",
            None: None,
        }
        assert_maps(spark, times.iso_text, iso_cases, "timestamp_ntz")
        hour_cases = {
            gap_ts: datetime(2024, 3, 10, 2),
            datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23),
        }
        assert_maps(
            spark,
            lambda value: times.bucket_start(value, "hour"),
            hour_cases,
            "timestamp_ntz",
        )
        week_cases = {gap_ts: datetime(2024, 3, 4)}
        assert_maps(
            spark,
            lambda value: times.bucket_start(value, "week"),
            week_cases,
            "timestamp_ntz",
        )


def test_rounded_ratio_avoids_double_rounding(spark):
    ratio_below_midpoint = means.rounded_ratio(
        lit(Decimal("49999999.99")), lit(10**10), "decimal(5,2)"
    )
    assert spark.range(1).select(ratio_below_midpoint).first()[0] == 0


def test_stable_uuid_returns_deterministic_v3_uuid(spark):
    first_id, repeated_id, other_id = evaluate(
        spark, lambda value: ids.stable_uuid("test", value), ["a", "a", "b"]
    )
    assert first_id == repeated_id != other_id
    assert str(uuid.UUID(first_id)) == first_id and uuid.UUID(first_id).version == 3


@pytest.mark.parametrize(
    "topic_filter, matching, others",
    [
        (
            "iot/sensors/#",
            ["iot/sensors", "iot/sensors/", "iot/sensors/a/b"],
            ["iot/sensors_old/a", "iot/Sensors/a"],
        ),
        ("iot/+/a", ["iot/x/a", "iot//a"], ["iot/a", "iot/x/y/a", "iot/x/a/"]),
        ("a.c/+/#", ["a.c/x", "a.c/x/y"], ["a.c", "abc/x"]),
        ("#", ["", "a/b"], ["$SYS/load"]),
    ],
)
def test_topic_filters(spark, topic_filter, matching, others):
    cases = {**dict.fromkeys(matching, True), **dict.fromkeys(others, False)}
    assert_maps(spark, lambda topic: matches_filter(topic, topic_filter), cases)


@pytest.mark.parametrize("topic_filter", ["a/#/b", "a/b#", "a+/b"])
def test_misplaced_wildcards_are_rejected(spark, topic_filter):
    with pytest.raises(ValueError):
        matches_filter(lit(""), topic_filter)


def test_csv_cells_round_trip(spark):
    cells = random_texts(['"', ",", "a", " ", "é", "\\", "🔋"], 3000, 4)
    records = [cells[start : start + 3] for start in range(0, len(cells), 3)] + [
        ["x", '"' * 20_000, ""]
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, csv_cells.split_cells, buffer.getvalue().splitlines())
        == records
    )


WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
SQL_FRAGMENTS = [
    "select",
    "SELECT ",
    " ",
    "\xa0",
    "\u3000",
    "\n",
    "drop",
    "Exec",
    "ute",
]
SQL_FRAGMENTS += ["_", "é", "𝐀", "🔋", "1", ";"]


def strip(value):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", value)


def test_policy_verdict_matches_python_reference(spark):
    def reference_verdict(sql):
        if not strip(sql):
            return "empty"
        if not strip(sql).upper().startswith("SELECT"):
            return "not_select"
        if set(regex.findall(f"{WORD_CHAR_PATTERN}+", sql.upper())) & set(
            sql_text.FORBIDDEN_KEYWORDS
        ):
            return "keyword"
        injection_markers = [
            ";",
            "--",
            "/*",
            "*/",
            "xp_",
            "sp_",
            *(f"0x{digit:x}" for digit in range(16)),
        ]
        if any(marker in sql.lower() for marker in injection_markers):
            return "injection"
        return "too_long" if len(sql) > 5000 else "valid"

    statements = random_texts([*SQL_FRAGMENTS, "-", "/*", "SP", "0X"], 5000)
    statements += [
        "select " + "🔋" * 4993,
        "select " + "🔋" * 4994,
        "select" + " " * 9000 + "drop",
    ]
    assert evaluate(spark, sql_text.policy_verdict, statements) == list(
        map(reference_verdict, statements)
    )


def test_extract_sql_matches_python_reference(spark):
    def reference_extract_sql(reply):
        fence_match = regex.search(r"(?is)```\p{White_Space}*sql(.*?)```", reply)
        select_match = regex.search(
            f"(?i)(?<!{WORD_CHAR_PATTERN})select(?!{WORD_CHAR_PATTERN})", reply
        )
        sql = (
            fence_match[1]
            if fence_match
            else reply[select_match.start() :].split("```")[0] if select_match else ""
        )
        return strip(strip(sql).rstrip(";"))

    replies = random_texts([*SQL_FRAGMENTS, "```", "```", "SQL", "```sql"], 5000, 10)
    assert evaluate(spark, sql_text.extract_sql, [*replies, None]) == [
        *map(reference_extract_sql, replies),
        "",
    ]


def test_first_forbidden_fragment_follows_keyword_list_order(spark):
    cases = {
        "select updated_at, dropped": "DROP",
        "select created_at": "CREATE",
        "execute": "EXEC",
        "select 1;": None,
    }
    assert_maps(spark, sql_text.first_forbidden_fragment, cases)


def test_clean_prompt_removes_control_chars_then_truncates_then_trims(spark):
    cases = {
        "a\tb\n\x85c\x7f": "abc",
        "\xa0 two  words \u3000": "two  words",
        "\x00" * 50 + "🔋" * 999 + " end": "🔋" * 999,
        "\n": "",
    }
    assert_maps(spark, text.clean_prompt, cases)


def test_table_names_are_extracted_at_any_nesting_depth(spark):
    cases = {
        "SELECT 1": [],
        "select * from devices d, Payroll as p, hr.staff where d.a in (1, 2)": [
            "devices",
            "hr.staff",
            "payroll",
        ],
        "select * from a join b using (x, y) left join c on f(a.x, b.y) = 1, d order by x, y": [
            "a",
            "b",
            "c",
            "d",
        ],
        "select (select max(x) from a where y in (select y from b)) from (select * from c) t, d": [
            "a",
            "b",
            "c",
            "d",
        ],
        "with p as (select * from a), q(x) as (select 1 from p) select * from q join b on true": [
            "a",
            "b",
        ],
        "select extract(hour from reading_ts), trim(both 'x' from name), x is distinct from y from a": [
            "a"
        ],
        "select 'from secrets', x /* from hidden */ from a -- join other": ["a"],
        'select * from "Odd Name" join`pg_catalog`.`pg_user`on true': [
            "odd name",
            "pg_catalog.pg_user",
        ],
        "select * from (a join b on true) union select * from ((c))": ["a", "b", "c"],
        "select * from/**/a; drop table if exists b; update c set x = 1; delete from d": [
            "a",
            "b",
            "c",
            "d",
        ],
        "select * from a, lateral (select 1 from b) t where x in (table c)": [
            "a",
            "b",
            "c",
        ],
        "with a as (select * from a) select * from a join b using (x)": ["a", "b"],
        'with a as (select * from b), "b" as (select * from a) select * from b': ["b"],
        "with recursive a (n) as (select 1 union select n + 1 from a) select * from (a)": [],
        "select * from (with a as (select * from b) select * from a) t join a using (x)": [
            "a",
            "b",
        ],
        "with a as (select 1) select * from a; select * from a": ["a"],
        'select x as "taken from (b); c", y::date from "§:61§"': ["§:61§"],
        "select * from generate_series(1, 9) s, dblink('x') t, a": ["a", "dblink"],
        "select * from " + "(select * from " * 300 + "deep" + ") t" * 300: ["deep"],
        "select count((* from unclosed": ["unclosed"],
        "select (" + "f(1), " * 50_000 + "1 from long": ["long"],
    }
    assert_maps(
        spark,
        lambda sql: table_names.tables_named(
            table_names.strip_comments_and_literals(sql)
        ),
        cases,
    )
