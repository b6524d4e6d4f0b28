"""Strict JSON parsing that requires the input to be exactly one well-formed object."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNESCAPED_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_END_SENTINEL = "_end_of_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def extract_string_fields(text: Column, keys: Sequence[str]) -> Column:
    """Extract the decoded values of `keys` as an array, or null if `text` is not a JSON object.

    Keys must be alphanumeric. Missing and non-string values become null. Most log lines contain
    exactly these keys, in order and without escapes, so they use a regex fast path that is several
    times faster than the JSON parser.
    """
    fields_pattern = ", ?".join(
        f'"{key}": ?{_UNESCAPED_STRING_PATTERN}' for key in keys
    )
    raw_values = F.regexp_extract_all(text, F.lit(': ?"([^"]*)"'), 1)
    return F.when(text.rlike(rf"\A\{{{fields_pattern}\}}\z"), raw_values).otherwise(
        _parse_json_object(text, keys)
    )


def _parse_json_object(text: Column, keys: Sequence[str]) -> Column:
    """Extract string fields with the JSON parser when the regex fast path does not apply.

    Spark's JSON functions ignore trailing content after the first value. To detect it, the input
    is wrapped in a two-element array that ends with a sentinel holding the input's hash. The
    sentinel is the second element only if the input is exactly one complete value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"values":['),
        text,
        F.lit(f',{{"{_END_SENTINEL}":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )

    def parse_fields(*field_names: str) -> Column:
        fields = ", ".join(
            [*(f"`{key}`: variant" for key in field_names), f"{_END_SENTINEL}: bigint"]
        )
        return F.from_json(
            wrapped,
            f"values array<struct<{fields}>>, damaged string",
            _STRICT_JSON_OPTIONS,
        )

    def extract_if_valid(parsed: Column) -> Column:
        first = F.get(parsed["values"], 0)
        second = F.get(parsed["values"], 1)
        # A variant cannot hold an object with duplicate keys, so validate the syntax separately.
        well_formed = parsed["damaged"].isNull() | parse_fields()["damaged"].isNull()
        strings = F.transform(F.array(*(first[key] for key in keys)), _string_or_null)
        return F.when(
            first.isNotNull() & (second[_END_SENTINEL] == sentinel) & well_formed,
            strings,
        )

    # Bind the parsed value to a lambda argument so Spark does not reparse it on each reference.
    return F.get(F.transform(F.array(parse_fields(*keys)), extract_if_valid), 0)


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
