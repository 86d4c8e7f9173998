"""Adding an expensive column so that it is computed once per row.

Catalyst may inline a projected expression into every later expression that
reads it.  For cheap expressions that is free, but a chain of regular
expressions read by three measures would run three times.  A one-row
``explode(array(x))`` is a generator, which the optimizer does not inline
through, so the value is computed once and read as a plain column; explode
keeps whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``name`` set to ``value``, evaluated exactly once per row."""
    others = [F.col(c) for c in df.columns if c != name]
    return df.select(*others, F.explode(F.array(value)).alias(name))
