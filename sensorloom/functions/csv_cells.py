"""Parse CSV records into arrays of cells.

``from_csv`` requires one schema for all rows and does not distinguish empty cells from missing ones. Each upload
has its own header and that distinction matters, so cells are looked up by position instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

_CELL_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_QUOTED_CELL_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'


def _unquote(cell: Column) -> Column:
    unescaped = replace(
        regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), lit('""'), lit('"')
    )
    return when(
        cell.startswith('"'),
        concat(unescaped, regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)),
    ).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a CSV record on commas. Cells may be double-quoted, with embedded quotes escaped by doubling."""
    parsed_cells = transform(
        regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN)), _unquote
    )
    return when(line.contains('"'), parsed_cells).otherwise(split(line, ","))


def first_cell_named(name: Column | str, header: Column, cells: Column) -> Column:
    """Return the cell in the first column named ``name``, or null if the column or cell is missing."""
    return get(cells, (array_position(header, name) - 1).cast("int"))


def last_cell_named(name: str, header: Column, cells: Column) -> Column:
    """Return the cell in the last column named ``name``, or null if the column or cell is missing."""
    position_from_end = nullifzero(array_position(reverse(header), name))
    return get(cells, (size(header) - position_from_end).cast("int"))
