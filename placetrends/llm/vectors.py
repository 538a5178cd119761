"""Vectors as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components from here on, once scaled, take no part. Below it, a hundred times the
#: inner product of vectors of up to 4,096 components stays within 64 bits.
LARGEST = 2**22


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vectors`` with each component x of ``embedding`` as floor(``scale`` * x).
    Drops null vectors and those with a component that is null, not finite or, once
    scaled, not below LARGEST in size."""
    scaled = lambda x: x.cast("double") * scale
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(scaled(x)) < LARGEST, F.lit(False)))
    return vectors.where(fits).withColumn("embedding", F.transform("embedding", lambda x: F.floor(scaled(x)).cast("int")))


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A column of lists as the rows of a matrix. Shorter ones are filled with zeros,
    and all are cut to ``width`` if given."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), max(width or 0, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out[:, :width]
