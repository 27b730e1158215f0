"""Evaluating an expensive expression once per row.

Catalyst merges adjacent projections and may copy an expression into every
place that reads its result, so a JSON parse read by five expressions can
run five times per row. A one-row ``inline`` is a boundary the optimizer
does not merge across: columns added through it are computed once, and
what follows reads them as plain columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated exactly once per row."""
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))
