"""Strict JSON parsing with Spark variants, which distinguish missing from null and 7 from "7"."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    is_variant_null,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

_DOCUMENT_COLUMN = "_document"
_END_SENTINEL = "end of the document"


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into each row's parsed document. Indexing extends it without evaluating it."""

    path: str

    def __getitem__(self, key: str | int) -> "JsonValue":
        return JsonValue(f"{self.path}[{key!r}]")

    def as_type(self, data_type: str) -> Column:
        """Cast the value to a Spark type, returning null if it is missing or the cast fails."""
        return try_variant_get(_DOCUMENT_COLUMN, self.path, data_type)

    def as_number(self) -> Column:
        """Return a JSON number as a double, or null for other values, including numeric strings."""
        is_string = self.as_type("binary").isNotNull()
        return when(~is_string, self.as_type("string").try_cast("double"))

    def is_present(self) -> Column:
        """Check whether the path exists, even if its value is a JSON null."""
        return self.as_type("variant").isNotNull()

    def has_value(self) -> Column:
        """Check whether the path exists and its value is not a JSON null."""
        return self.is_present() & ~is_variant_null(self.as_type("variant"))

    def is_object(self) -> Column:
        """Check for a JSON object. Only objects cast to a struct; missing fields are allowed."""
        return self.as_type("struct<any: variant>").isNotNull()

    def is_array(self) -> Column:
        """Check for a JSON array. Only arrays pass the cast; mismatched elements become null."""
        return self.as_type("array<struct<any: variant>>").isNotNull()


def parse_json(df: DataFrame, json_column: str) -> tuple[DataFrame, JsonValue]:
    """Parse ``json_column`` and return the DataFrame and root value, which is missing if malformed.

    Spark's parser ignores any content after the first value. To detect trailing content, the text
    is wrapped in an array with a sentinel, which must be parsed as the second element.

    JSON permits duplicate keys, so this enables them in the session config. The last value is kept.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = try_parse_json(concat(lit("["), json_column, lit(f',"{_END_SENTINEL}"]')))
    array = JsonValue("$")
    validated = when(array[1].as_type("string") == _END_SENTINEL, col(_DOCUMENT_COLUMN))
    return (
        df.withColumn(_DOCUMENT_COLUMN, wrapped).withColumn(
            _DOCUMENT_COLUMN, validated
        ),
        array[0],
    )
