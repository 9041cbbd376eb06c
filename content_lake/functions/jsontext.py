"""JSON text for nested arrays and keyword lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NESTED_COLUMNS = ("authors", "launches", "events")


def array_json(col: Column) -> Column:
    """Compact JSON text of an array: ["a","b"]; [] for empty; NULL stays NULL."""
    return F.when(col.isNotNull(), F.to_json(col))


def row_digest(*cols: str) -> Column:
    """SHA-256 of the columns' names and values: as good as the values for telling whether rows are equal, and short."""
    values = F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.unhex(F.sha2(values, 256))


def nested_to_json(df: DataFrame, cols=NESTED_COLUMNS) -> DataFrame:
    """Serialise whichever nested columns exist, leaving ones that are already text."""
    present = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {
            c: array_json(F.col(c))
            for c in cols
            if c in present and not isinstance(present[c], StringType)
        }
    )
