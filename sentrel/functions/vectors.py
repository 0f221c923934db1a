"""ML vectors in long form.

Feature vectors are kept sparse; for inspection and for comparing with plain
SQL they are turned into one row per stored entry.  The conversion goes
through the vector's JSON form, so it stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VECTOR_JSON = "struct<v: struct<type: tinyint, size: int, indices: array<int>, values: array<double>>>"


def vector_struct(vec: str | Column) -> Column:
    """The vector as ``struct<type, size, indices, values>``; dense vectors get explicit indices."""
    c = F.col(vec) if isinstance(vec, str) else vec
    s = F.from_json(F.to_json(F.struct(c.alias("v"))), _VECTOR_JSON)["v"]
    n = F.size(s["values"])
    dense_indices = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    indices = F.when(s["type"] == 1, dense_indices).otherwise(s["indices"])
    size = F.when(s["type"] == 1, n).otherwise(s["size"])
    return F.struct(size.alias("size"), indices.alias("indices"), s["values"].alias("values"))


def vector_entries(df: DataFrame, vec: str, index_name: str, value_name: str,
                   keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per stored entry of ``vec``: ``keep`` columns, index and value.

    Sparse vectors give exactly their stored entries, including stored zeros.
    """
    s = vector_struct(vec)
    zipped = F.arrays_zip(s["indices"].alias(index_name), s["values"].alias(value_name))
    return df.select(*keep, F.inline(zipped))


def vector_element(vec: str | Column, i: int) -> Column:
    """Element ``i`` of a vector as a double."""
    from pyspark.ml.functions import vector_to_array
    c = F.col(vec) if isinstance(vec, str) else vec
    return vector_to_array(c)[i]
