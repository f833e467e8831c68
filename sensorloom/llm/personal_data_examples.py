"""Labelled sentences for bootstrapping the PII tagger. All values are synthetic."""

import random
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EXAMPLE_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"

# Templates for each entity kind, and cue words that may precede it. Placeholders: 9 is a digit, N a number up to 255,
# F a hex digit, C an uppercase letter, Z a lowercase word, W a capitalized word and U an uppercase word.
_ENTITY_TEMPLATES = {
    "email": [
        "Z@Z.Z",
        "Z.Z@Z.Z",
        "W.W@Z.Z",
        "Z.99@Z9.Z.Z",
        "Z_Z9@Z-Z.Z",
        "Z[at]Z.Z",
        "Z [at] Z.Z",
        "Z.Z [at] Z.Z",
    ],
    "ip": ["N.N.N.N", "N.N.N.N", "N.N.N.N:9999", "9999:FFF:FFFF:F:FFFF:FFFF:FFF:FFFF"],
    "card": [
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "+99 99 9999 9999",
        "+99999999999",
        "+9-999-999-9999",
        "0999/9999999",
    ],
    "national_id": ["999-99-9999"],
    "name": ["W", "W W", "W W-W"],
}
_CUE_WORDS = {
    "email": ["", "", "", "mail", "to", "Email:"],
    "ip": ["", "", "", "from", "host", "IP:"],
    "card": ["", "", "", "card", "number", "Card:"],
    "phone": ["", "", "", "call", "on", "Tel:"],
    "national_id": ["", "", "SSN", "ID:"],
    "name": [
        "Mr.",
        "Mrs.",
        "Ms.",
        "Mx.",
        "Dr.",
        "Prof.",
        "Herr",
        "Frau",
        "Mme",
        "Sra.",
        "Name:",
    ],
}
# Filler text, and hard negatives that only resemble PII.
_FILLER_TEMPLATES = (
    ["Z"] * 14
    + "Z, Z, Z. Z.Z W W W. W, U U! (Z) Z* | - [Z] the of and to on in at from number call card".split()
)
_HARD_NEGATIVES = [
    *"9 99 999 9999 99999 999999 9999999 99999999 9999999999 9999999999999 9.9 99.99 9,999 9,999,999.99".split(),
    *"$99.99 99% +9 +99 (999) (9999) 99:99 99:99:99 9999-99-99 99.99.9999 99/99/9999 9999-9999 99-99".split(),
    *"9.9.9 v9.99.9 Z.Z Z.Z.Z Z-Z W-W Z_Z Z9 CC-9999999 Z=Z = @Z https://Z.Z/Z CCCC99CC9CCCC9CCCCCC".split(),
    *("F" * size for size in (8, 18, 32, 40)),
    *("Z. W", "W. W", "W W", "W W W", "9999 9999", "99 999", "Z: W"),
]
_TRAILING_PUNCTUATION = ["", "", "", "", ".", ",", "!", "*", ")"]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled sentences with ``EXAMPLE_SCHEMA``.

    Add rows from your own data to train on other entity kinds and formats.
    """
    rng = random.Random(seed)
    rows = [_generate_sentence(rng) for _ in range(count)]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(EXAMPLE_SCHEMA)))
    )


def _generate_sentence(rng: random.Random) -> dict:
    """Generate a labelled sentence. Some use title or upper case so that capitalization alone does not imply a name."""
    text, spans = "", []
    apply_case = rng.choices([str, str.title, str.upper], [15, 4, 1])[0]
    for _ in range(rng.randint(1, 14)):
        draw, [repeats] = rng.random(), rng.choices([1, 5], [15, 1])
        if draw < 0.15:
            kind = rng.choice(list(_ENTITY_TEMPLATES))
            text += f"{rng.choice(_CUE_WORDS[kind])} ".lstrip()
            value = _fill_template(rng.choice(_ENTITY_TEMPLATES[kind]), rng)
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += f"{value}{rng.choice(_TRAILING_PUNCTUATION)} "
        elif draw < 0.35:
            text += (
                f"{_fill_template(rng.choice(_HARD_NEGATIVES), rng)}{rng.choice(_TRAILING_PUNCTUATION)} "
                * repeats
            )
        else:
            text += (
                f"{apply_case(_fill_template(rng.choice(_FILLER_TEMPLATES), rng))} "
                * repeats
            )
    return {"text": text.rstrip(), "spans": spans}


def _fill_template(layout: str, rng: random.Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol in "ZWU":
            word = "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
            return {"Z": word, "W": word.title(), "U": word.upper()}[symbol]
        if symbol == "N":
            return str(rng.randrange(rng.choice((10, 100, 256, 256))))
        return rng.choice(
            {"9": digits, "F": digits + "abcdef", "C": ascii_uppercase}.get(
                symbol, symbol
            )
        )

    return "".join(map(expand_symbol, layout))
