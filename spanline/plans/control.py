"""Control metrics for a build and their comparison against an immutable baseline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.operators.frames import union_all

# Table name -> metric name -> SQL aggregate expression.
CONTROL_METRICS = {
    "bands": {"bands": "count(*)", "dated_bands": "count(y0)"},
    "albums": {"albums": "count(*)"},
    "genres": {"genres": "count(*)"},
    "density": {"density": "count(*)", "density_sum": "coalesce(sum(present), 0)"},
    "members": {"members": "count(*)"},
    "frieze": {"frieze": "count(*)"},
    "lineage": {"lineage": "count(*)", "strong_links": "count_if(shared >= 2)"},
}
BASELINE_METRICS = CONTROL_METRICS | {
    "bands": CONTROL_METRICS["bands"]
    | {
        "y0_declared": "count_if(y0_source = 'declared')",
        "y0_first_album": "count_if(y0_source = 'first_album')",
        "y_end_declared": "count_if(y_end_source = 'declared')",
        "y_end_last_album": "count_if(y_end_source = 'last_album')",
    }
}
_METRIC_SCHEMA = "metric string, value bigint"


def compute_control_metrics(
    tables: Mapping[str, DataFrame],
    table_metrics: Mapping[str, Mapping[str, str]] = CONTROL_METRICS,
) -> DataFrame:
    """Return one row per ``metric`` with its ``value``, scanning each table once."""
    return union_all(
        tables[table_name]
        .selectExpr(
            *(f"{agg_expr} AS {metric}" for metric, agg_expr in metrics.items())
        )
        .unpivot([], list(metrics), "metric", "value")
        for table_name, metrics in table_metrics.items()
    )


def write_baseline(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write a build's metrics as the baseline. Fails if a baseline already exists."""
    compute_control_metrics(tables, BASELINE_METRICS).write.json(
        folder, mode="errorifexists"
    )


def compare_with_baseline(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Return each metric's ``expected`` and ``actual`` values, ``difference`` and ``ok`` flag."""
    actual = compute_control_metrics(tables, BASELINE_METRICS)
    baseline = actual.sparkSession.read.json(folder, _METRIC_SCHEMA, mode="FAILFAST")
    joined = baseline.withColumnRenamed("value", "expected").join(
        actual.withColumnRenamed("value", "actual"), "metric", "full"
    )
    return joined.withColumns(
        {"difference": F.expr("actual - expected"), "ok": F.expr("actual <=> expected")}
    )
