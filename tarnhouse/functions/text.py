"""String parsing helpers. Invalid input returns null instead of raising an error."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    from_json,
    left,
    lit,
    regexp_replace,
    rint,
    sha1,
    transform,
    when,
)

from tarnhouse.functions.times import parse_iso_date
from tarnhouse.schemas import Schema

_DECIMAL = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"
_INTEGER = r"^\s*[+-]?\d++\s*\z"


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` removes only spaces."""
    return regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def parse_number(text: Column) -> Column:
    """Parse a finite double, rejecting ``NaN``, ``inf`` and ``1d``, which Spark's cast accepts."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from digits with an optional sign."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_whole_number(text: Column) -> Column:
    """Parse a 32-bit integer, also accepting decimal notation such as ``3.0``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (number == rint(number)), number.try_cast("int"))


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Parse the string columns that ``schema`` declares as dates or numbers."""
    parsers = {
        "date": parse_iso_date,
        "int": parse_whole_number,
        "double": parse_number,
    }
    return df.withColumns(
        {
            name: parsers[data_type](col(name))
            for name, data_type in schema.items()
            if data_type in parsers
        }
    )


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small mapping without a join, returning null if it is missing."""
    case_expr = when(lit(False), None)
    for map_key, value in mapping.items():
        case_expr = case_expr.when(key == map_key, value)
    return case_expr


def text_array(values: Iterable[str]) -> Column:
    """Build a string array literal. Unlike ``lit``, this handles empty and large arrays."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def to_folder_name(text: Column) -> Column:
    """Convert a string to a short, unique, filesystem-safe folder name."""
    sanitized = left(regexp_replace(text, r"[^\w.-]", "_"), lit(80))
    name_with_hash = concat(sanitized, lit("~"), sha1(text))
    return when(text.rlike(r"^[a-zA-Z0-9][\w.-]{0,119}\z"), text).otherwise(
        name_with_hash
    )


def make_names_unique(header: Column, taken: Sequence[str] = ()) -> Column:
    """Make header names unique so they can be used as keys.

    Names that are empty, duplicated, in ``taken`` or contain ``#`` get a ``#<position>`` suffix.
    """

    def make_unique(name: Column, index: Column) -> Column:
        is_first = array_position(header, name) == index + 1
        is_available = is_first & ~name.isin("", *taken) & ~name.contains("#")
        return when(is_available, name).otherwise(
            concat(name, lit("#"), (index + 1).cast("string"))
        )

    return transform(header, make_unique)


def header_indices(names: Column, header: Column) -> Column:
    """Return each name's index in ``header``, or -1 if missing (``get`` returns null for -1)."""
    return transform(names, lambda name: (array_position(header, name) - 1).cast("int"))
