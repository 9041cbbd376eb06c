"""Comparing two warehouse loads fact by fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import row_digest
from .warehouse import FACT_KEY, FACT_VALUES


def compare_fact_loads(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per fact after the second load: both content keys and whether key and values are identical.

    Values are compared by digest, so that no text is shuffled.
    """
    a, b = (
        load.select(*FACT_KEY, F.col("content_key").alias(f"content_key_{name}"), row_digest(*FACT_VALUES).alias(f"_{name}"))
        for load, name in ((first, "first"), (second, "second"))
    )
    same = F.col("content_key_first").eqNullSafe(F.col("content_key_second")) & F.col("_first").eqNullSafe(F.col("_second"))
    return b.join(a, list(FACT_KEY), "left").select(*FACT_KEY, "content_key_first", "content_key_second", same.alias("same"))
