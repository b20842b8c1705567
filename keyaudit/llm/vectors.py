"""Vectors of whole numbers, as tasks read them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector has only finite numbers and the table's greatest length.

    An empty vector counts as none, and so does a null one.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = table.where(F.coalesce(finite, F.lit(False)))
    return rows.where(F.size(vector) == (rows.agg(F.max(F.size(vector))).scalar()))


def grid(vector_column: str, steps: int, offset: int = 0) -> Column:
    """Every entry times ``steps``, rounded down, plus ``offset``, as whole numbers."""
    return F.transform(
        F.col(vector_column).cast("array<double>"), lambda c: F.floor(c * F.lit(float(steps))) + F.lit(offset).cast("long")
    )


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long vectors as one matrix with a row each."""
    return np.asarray(batch[column].flatten()).reshape(batch.num_rows, -1)
