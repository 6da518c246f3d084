"""String trimming, normalization and formatting."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"
NULL_MARKER = "~"


def trim_ascii(text: Column | str) -> Column:
    """Trim ASCII whitespace only, preserving Unicode separators such as U+2028."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def _fold_case_and_accents(texts: pa.Array) -> pa.Array:
    decomposed = pc.utf8_normalize(texts, "NFD")
    lowercased = pc.utf8_lower(pc.replace_substring_regex(decomposed, r"\p{Mn}", ""))
    return pc.replace_substring(lowercased, "ς", "σ")


def fold_case_and_accents(text: Column | str) -> Column:
    """Fold case and strip accents: decompose to NFD, drop nonspacing marks, then lowercase.

    Both lowercase sigmas fold to one character because they share an uppercase form. Letters that
    do not decompose, such as a slashed o, stay distinct. Spark's accent-insensitive collations
    would merge them, so this uses Arrow's vectorised string kernels.
    """
    return F.arrow_udf(_fold_case_and_accents, "string")(text)


def format_values(*values: Column) -> Column:
    """Format values as ``a|b|c``, rendering nulls as ``~``."""
    return F.array_join(
        F.array(*(value.cast("string") for value in values)), "|", NULL_MARKER
    )


def format_list(entries: Column | str) -> Column:
    """Format a string array as ``a;b;c``, rendering null elements as ``~``."""
    return F.array_join(entries, ";", NULL_MARKER)
