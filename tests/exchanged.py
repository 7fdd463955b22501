"""How many rows a finished DataFrame sent between tasks."""

from __future__ import annotations

from contextlib import contextmanager


def rows_exchanged(df) -> int:
    """Rows written by all shuffles of ``df``, which must have been collected."""

    def count(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return count(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return count(node.plan())
        own = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        return (own.get().value() if own.isDefined() else 0) + sum(count(children.apply(k)) for k in range(children.size()))

    return count(df._jdf.queryExecution().executedPlan())


@contextmanager
def without_broadcasts(spark):
    """Join small tables as Spark joins large ones."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)
