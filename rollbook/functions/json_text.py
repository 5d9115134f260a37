"""Strict parsing and serialization of flat JSON documents with `from_json` and `to_json`.

`from_json` alone parses `5` and `"5"` as the same string and ignores trailing content after the first value, while the
variant type rejects an unquoted NaN. To work around this, the text is *tagged* before parsing: every JSON string,
including keys, is prefixed with a space. The tag identifies which parsed values were strings, and lets an untagged
sentinel key mark the end of the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from rollbook.functions.numbers import parse_decimal, parse_integer
from rollbook.functions.values import finite_or_null, holds

_TAG = " "
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "corrupt",
}
# `allowNonNumericNumbers` accepts Infinity and INF as well as NaN. No other unquoted literal contains "I".
_BARE_INFINITY_PATTERN = r'(?s)\A(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'


def parse_document(text: Column, schema: StructType) -> Column:
    """Parse text expected to be a single JSON object with the schema's keys.

    Select the result as a column, then pass it through `complete_object_or_null` and `typed_fields`.
    """
    return _parse_strict(text, _tagged_type(schema.names))


def parse_store_file(text: Column, collection: str) -> Column:
    """Parse text expected to have the form `{collection: {key: document, ...}, ...}`.

    Select the result as a column, then pass it through `complete_object_or_null` and `store_entries`.
    """
    return _parse_strict(text, _tagged_type([collection], "map<string, string>"))


def complete_object_or_null(parsed: Column) -> Column:
    """Return the parsed object if the text was exactly one complete JSON object (unquoted NaN allowed), else null."""
    items = parsed["items"]
    is_complete = (
        parsed["corrupt"].isNull()
        & (F.size(items) == 2)
        & holds(F.get(items, 1)["end"])
    )
    return F.when(is_complete, F.get(items, 0))


def store_entries(store: Column, collection: str) -> Column:
    """A collection's entries in file order, repeated keys included, for `entry_key` and `entry_document`."""
    return F.map_entries(store[_TAG + collection])


def entry_key(entry: Column) -> Column:
    return _untag(entry["key"])


def is_document(entry: Column) -> Column:
    """Check whether the entry's value is a JSON object. A string containing JSON does not count."""
    return entry["value"].startswith("{")


def entry_document(entry: Column, schema: StructType) -> Column:
    """Parse the entry's value into the tagged struct expected by `typed_fields`."""
    return F.from_json(entry["value"], _tagged_type(schema.names))


def typed_fields(document: Column, schema: StructType) -> list[Column]:
    """Return one typed column per schema field.

    Numbers may be quoted or unquoted, and string fields must be JSON strings. Any other value becomes null.
    """
    return [
        _cast_field(document[_TAG + field.name], field).alias(field.name)
        for field in schema
    ]


def to_document(schema: StructType) -> Column:
    """Serialize the schema's columns as one line of standard JSON, writing null, NaN and infinities as null."""
    values = [
        (
            finite_or_null(F.col(field.name))
            if field.dataType == DoubleType()
            else F.col(field.name)
        ).alias(field.name)
        for field in schema
    ]
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})


def _parse_strict(text: Column, object_type: str) -> Column:
    wrapped = F.concat(F.lit('{"items":['), _tag(text), F.lit(',{"end":true}]}'))
    has_infinity = (text.contains("Inf") | text.contains("INF")) & text.rlike(
        _BARE_INFINITY_PATTERN
    )
    return F.from_json(
        F.when(~has_infinity, wrapped),
        f"items array<{object_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _tag(text: Column) -> Column:
    """Insert a space after every opening or closing quote. JSON ignores the space after a closing quote.

    Escaped backslashes, then escaped quotes, are first rewritten as Unicode escapes, so only delimiting quotes remain.
    """
    unicode_escaped = F.replace(
        F.replace(text, F.lit(r"\\"), F.lit(r"\u005c")), F.lit(r"\""), F.lit(r"\u0022")
    )
    normalized = F.when(text.contains("\\"), unicode_escaped).otherwise(text)
    return F.replace(normalized, F.lit('"'), F.lit(f'"{_TAG}'))


def _tagged_type(field_names: Sequence[str], value_type: str = "string") -> str:
    fields_ddl = "".join(
        f"`{_TAG}{name.replace('`', '``')}` {value_type}, " for name in field_names
    )
    return f"struct<{fields_ddl}`end` boolean>"


def _untag(value: Column) -> Column:
    return F.when(value.startswith(_TAG), F.substr(value, F.lit(2)))


def _cast_field(value: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return _untag(value)
    # The numeric parsers ignore surrounding spaces, so quoted numbers don't need untagging.
    return {LongType(): parse_integer, DoubleType(): parse_decimal}[field.dataType](
        value
    )
