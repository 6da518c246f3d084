"""Helpers that control how expressions are evaluated or compared."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_list(values: Sequence[str]) -> str:
    """Format strings as a list of escaped SQL literals for an ``IN`` clause."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "('" + "', '".join(escaped) + "')"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by copying the projected expression, but it
    never pushes one below the generator that produces its column.
    """
    return F.explode(F.array(value))


def nulls_last_key(columns: Sequence[str]) -> Column:
    """Return a struct sort key that orders rows by ``columns`` with nulls last."""
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, preserving input order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
