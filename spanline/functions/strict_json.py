"""Strict JSON parsing that accepts only complete, valid documents."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_DIALECT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Random field name, so the input cannot spoof it.
_SENTINEL = f"seal{uuid.uuid4().hex}"


def parse_object(
    text: Column, fields: str, *, control_characters: bool = False
) -> Column:
    """Parse ``text`` as exactly one JSON object with the given fields, or return null if invalid.

    ``from_json`` alone returns partial results on error and ignores content after the first value.
    To detect truncated input or trailing content, the text is wrapped in a two-element array whose
    field name and last element are sentinels that the input cannot spoof.
    ``control_characters`` allows unescaped control characters, such as tabs, inside strings.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
        ),
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>, error string",
        {
            **STRICT_DIALECT,
            "allowUnquotedControlChars": str(control_characters).lower(),
            "columnNameOfCorruptRecord": "error",
        },
    )

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        is_valid = (
            parsed["error"].isNull()
            & (F.size(values) == 2)
            & F.get(values, 1)[_SENTINEL]
        )
        return F.when(is_valid, values[0].dropFields(_SENTINEL))

    # Bind the envelope to a lambda argument so that repeated references parse it only once.
    return F.transform(F.array(envelope), unwrap_envelope)[0]


def json_type_in(value: Column, *types: str) -> Column:
    """Check whether a variant's type is in ``types``, e.g. ``STRING``, ``BIGINT`` or ``VOID``."""
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID")).isin(*types)
