"""Strict parsing of JSON text from external sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def array_elements(text: Column) -> Column:
    """Return each element of a JSON array as text, or null unless `text` is exactly one well-formed array.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is wrapped in an
    outer array and followed by its hash as a sentinel, which is the second element only if nothing trails the array.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(",["), sentinel, F.lit("]]"))
    # Bind the parsed value to a lambda variable so it is parsed once, however often the predicate references it.
    validated = F.filter(
        F.array(F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)),
        lambda outer: (F.size(outer) == 2) & (F.get(outer, 1) == F.array(sentinel)),
    )
    return _requote_string_elements(F.get(F.get(validated, 0), 0), text)


def is_object(text: Column) -> Column:
    """Return whether `text` is exactly one well-formed JSON object."""
    values = array_elements(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(text.rlike(r"^\s*\{") & (F.array_size(values) == 1), F.lit(False))


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct. Fields that are missing or have the wrong type are null.

    A `string` field is the exception: it captures the raw JSON of any value. To accept only strings, read it as
    `variant` and use `text_of`.
    """
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def text_of(value: Column) -> Column:
    """Return the string value of a variant, or null if it is not a JSON string."""
    return F.when(F.to_json(value).startswith('"'), value.cast("string"))


def get_json_number(text: Column, path: str) -> Column:
    """Return the number at a JSON path, or null for any other value, including a quoted number."""
    return F.to_json(
        F.try_variant_get(F.try_parse_json(text), path, "variant")
    ).try_cast("double")


def _requote_string_elements(elements: Column, text: Column) -> Column:
    """Restore the quotes Spark strips from string elements, so a string containing JSON is not taken for a record.

    A string that encodes a record always contains a backslash, so nearly all inputs skip the second parse.
    """
    variants = F.from_json(text, "array<variant>")

    def requote(element: Column, value: Column) -> Column:
        return F.when(
            F.schema_of_variant(value) == "STRING", F.to_json(value)
        ).otherwise(element)

    return F.when(
        text.contains("\\") & variants.isNotNull(),
        F.zip_with(elements, variants, requote),
    ).otherwise(elements)
