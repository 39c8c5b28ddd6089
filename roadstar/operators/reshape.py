"""Wide-to-long reshaping of measure columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MixedValueTypes(TypeError):
    """The columns to unpivot do not share one type."""


def unpivot_checked(df: DataFrame, ids: list[str], values: list[str],
                    name_col: str, value_col: str) -> DataFrame:
    """One row per (input row, value column); NULL and zero values are kept.

    ``DataFrame.unpivot`` would silently widen mixed types (int and double to
    double), so the value columns' types are checked on the driver first and
    a mismatch fails before any row is produced.
    """
    types = {df.schema[c].dataType.simpleString() for c in values}
    if len(values) == 0 or len(types) != 1:
        raise MixedValueTypes(f"value columns must share one type, found {sorted(types)}")
    return df.unpivot(ids, values, name_col, value_col)


def unpivot_with_ids(df: DataFrame, ids: list[str], values: list[tuple[int, str]],
                     id_col: str, value_col: str) -> DataFrame:
    """Like :func:`unpivot_checked` but labels each value with a numeric id.

    ``values`` pairs an id with a column name; the generator is a single
    ``Expand``-like ``inline`` inside the same code-generated stage.
    """
    names = [c for _, c in values]
    types = {df.schema[c].dataType.simpleString() for c in names}
    if len(values) == 0 or len(types) != 1:
        raise MixedValueTypes(f"value columns must share one type, found {sorted(types)}")
    pairs = F.array(*[
        F.struct(F.lit(i).cast("bigint").alias(id_col), F.col(c).alias(value_col))
        for i, c in values
    ])
    return df.select(*ids, F.inline(pairs))
