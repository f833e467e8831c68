"""Parse and build JSON objects, preserving the JSON type of each member.

Validation must distinguish ``"12"`` from ``12`` and a missing member from an explicit null. ``from_json`` loses
both distinctions, so objects are parsed as variants.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    create_map,
    explode,
    instr,
    is_variant_null,
    lit,
    map_concat,
    map_filter,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

MEMBERS_COLUMN = "members"


def decode_utf8(payload: Column) -> Column:
    """Decode ``payload`` as UTF-8, returning null if its bytes are invalid."""
    return try_validate_utf8(payload.cast("string"))


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value."""
    return _sentinel_matches(_sealed(text), xxhash64(text))


def with_json_members(df: DataFrame, text: Column, names: Iterable[str]) -> DataFrame:
    """Add a ``members`` struct of ``names`` for ``JsonMember`` to read. It is null unless ``text`` is one JSON object.

    The struct is emitted through a single-element ``explode``, which stops the optimizer from inlining the parse
    into every downstream filter on a member.

    For duplicate keys, the last value is kept. Spark only supports this through a config option, so it is set here
    on the session of ``df`` to make parsing consistent across jobs.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = ", ".join(f"`{name}`: variant" for name in sorted(set(names)))
    parsed_df = df.withColumns({"_sealed": _sealed(text), "_seal": xxhash64(text)})
    is_valid = _sentinel_matches(col("_sealed"), col("_seal"))
    members = when(is_valid, try_variant_get("_sealed", "$[0]", f"struct<{fields}>"))
    return parsed_df.select(*df.columns, explode(array(members)).alias(MEMBERS_COLUMN))


class JsonMember:
    """Accessor for a member parsed by ``with_json_members``. Typed properties return null on a type mismatch."""

    def __init__(self, name: str):
        self._value = col(MEMBERS_COLUMN)[name]
        self._kind = schema_of_variant(self._value)

    @property
    def is_absent(self) -> Column:
        return self._value.isNull()

    @property
    def is_null(self) -> Column:
        """Whether the member is an explicit JSON ``null``."""
        return is_variant_null(self._value)

    @property
    def is_string(self) -> Column:
        return self._kind == "STRING"

    @property
    def is_number(self) -> Column:
        return substring_index(self._kind, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")

    @property
    def is_object(self) -> Column:
        return self._value.try_cast("struct<>").isNotNull()

    @property
    def text(self) -> Column:
        """The value as text: strings are unchanged, null stays null, and other values are serialized as JSON."""
        return self._value.cast("string")

    @property
    def json(self) -> Column:
        """The value serialized as JSON, or SQL null for a JSON null."""
        return when(~self.is_null, to_json(self._value))

    @property
    def string(self) -> Column:
        return when(self.is_string, self.text)

    @property
    def number(self) -> Column:
        return when(self.is_number, self.coerced("double"))

    @property
    def integer(self) -> Column:
        return when(self._kind == "BIGINT", self.coerced("bigint"))

    @property
    def boolean(self) -> Column:
        return when(self._kind == "BOOLEAN", self.coerced("boolean"))

    def string_or(self, default: str | None) -> Column:
        """Return the string value, or ``default`` if the member is missing. An explicit null stays null."""
        return when(self.is_absent, lit(default)).otherwise(self.string)

    def coerced(self, sql_type: str) -> Column:
        """Cast the value to ``sql_type``, or return null if it does not fit. Booleans become 1 or 0 in numeric types."""
        return self._value.try_cast(sql_type)


def set_member(object_text: Column, name: str, value: Column) -> Column:
    """Return the JSON object ``object_text`` with the string member ``name`` set to ``value``.

    The member is prepended, leaving the remaining text unchanged. The object is only parsed and reserialized
    if it may already contain the key, including in Unicode-escaped form.
    """
    prefix = concat(lit(f'{{"{name}":'), json_string(value))
    rest = substr(object_text, instr(object_text, "{") + 1)
    prepended = concat(prefix, when(object_text.contains('"'), ",").otherwise(""), rest)

    members = try_parse_json(object_text).try_cast("map<string, variant>")
    other_members = map_filter(members, lambda key, _: key != name)
    reserialized = to_json(
        map_concat(other_members, create_map(lit(name), value.cast("variant")))
    )
    return when(
        object_text.contains(name) | object_text.contains("\\u00"), reserialized
    ).otherwise(prepended)


def json_string(text: Column) -> Column:
    """Encode ``text`` as a quoted and escaped JSON string."""
    return btrim(to_json(array(text)), lit("[]"))


def json_struct(members: Mapping[str, Column]) -> Column:
    """Build a struct that ``to_json_object`` serializes as a nested object."""
    return struct(*(value.alias(name) for name, value in members.items()))


def to_json_object(members: Mapping[str, Column]) -> Column:
    """Serialize ``members`` as a JSON object, including null fields."""
    return to_json(json_struct(members), {"ignoreNullFields": "false"})


def _sealed(text: Column) -> Column:
    """Parse ``text`` wrapped in a JSON array, with its hash appended as a sentinel.

    Spark's parser stops after the first value and ignores trailing content. The sentinel is the second
    element only if ``text`` has no trailing content.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def _sentinel_matches(parsed_array: Column, sentinel: Column) -> Column:
    return try_variant_get(parsed_array, "$[1]", "bigint").eqNullSafe(sentinel)
