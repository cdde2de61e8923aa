"""Pearson correlations for many columns, accumulated per partition with one matrix multiplication per batch."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.sql_text import quoted


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return the correlation matrix of non-null integer columns, with NaN for constant ones. Scans ``df`` twice."""
    numeric_df = df.select(*map(quoted, columns))
    n_cols = len(columns)
    means = np.array(
        numeric_df.select(*[F.avg(quoted(name)) for name in columns]).first(), float
    )

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_cols, n_cols))
        for batch in batches:
            centred = (
                np.array([column.to_numpy() for column in batch.columns])
                - means[:, None]
            )
            total += centred @ centred.T
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    partials_df = numeric_df.mapInArrow(sum_cross_products, "cell long, product double")
    sums = np.zeros((n_cols, n_cols))
    for flat_idx, total in partials_df.groupBy("cell").sum("product").collect():
        sums.flat[flat_idx] = total
    scales = np.sqrt(np.outer(sums.diagonal(), sums.diagonal()))
    return np.divide(
        sums, scales, out=np.full_like(sums, np.nan), where=scales > 0
    ).clip(-1, 1)
