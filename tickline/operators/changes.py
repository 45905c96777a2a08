"""Change tracking per key: first / changed / unchanged labels and last-write-wins values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.ordering import number_rows, rows_frame


def detect_changes(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: str = "previous_value",
    status: str = "status",
    labels: tuple[str, str, str] = ("registered", "changed", "unchanged"),
) -> DataFrame:
    """Label each row by comparing ``value`` with the key's previous row.

    The first row of a key gets ``labels[0]``; later rows ``labels[1]`` when the
    value differs (null-safe), else ``labels[2]``. Rows are numbered per key and
    the one-row look-back runs per (key, block), so a busy key is not one task.
    """
    numbered = number_rows(df, order_by, keys, name="_rn")
    framed = rows_frame(
        numbered,
        keys,
        "_rn",
        1,
        0,
        lambda w: {previous: F.lag(F.col(value), 1).over(w)},
    )
    first, changed, same = labels
    label = (
        F.when(F.col("_rn") == 0, F.lit(first))
        .when(~F.col(value).eqNullSafe(F.col(previous)), F.lit(changed))
        .otherwise(F.lit(same))
    )
    return framed.withColumn(status, label).drop("_rn")
