"""A user's own Python function applied to a column, in Arrow batches.

Built-in functions stay inside whole-stage code generation and should be
preferred; this wrapper is for logic that has no built-in form.  It runs as
a pandas UDF, so values cross to Python a batch at a time, and NULL is
passed through without being handed to the function.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DataType


def apply_python(col: Column, fn: Callable[[Any], Any], return_type: DataType, vectorized: bool = False) -> Column:
    """``fn`` applied to every non-NULL value of ``col``; the result has ``return_type``.

    With ``vectorized=False`` the function takes one value at a time.  With
    ``vectorized=True`` it takes a pandas Series of the batch's non-NULL
    values and returns a sequence of the same length, which avoids a Python
    call per row.
    """

    def run(values: pd.Series) -> pd.Series:
        present = values.notna()
        out = pd.Series([None] * len(values), index=values.index, dtype=object)
        if present.any():
            done = fn(values[present]) if vectorized else values[present].map(fn)
            out[present] = list(done)
        return out

    return pandas_udf(run, return_type)(col)
