"""Reading physical plans: what ``explain`` shows, and what their exchanges counted."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()


def shuffled_bytes(df: DataFrame) -> int:
    """Bytes before compression that the collected ``df`` sent through its exchanges."""

    def below(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(node.plan())
        own = node.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(below(node.children().apply(i)) for i in range(node.children().size()))

    return below(df._jdf.queryExecution().executedPlan())
