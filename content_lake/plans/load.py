"""Warehouse loads: dimensions, then facts, checked and published all or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import warehouse
from ..sources import versioned

WAREHOUSE_TABLES = ("dim_date", "dim_source", "dim_topic", "fact_content", "fact_trends_daily")


class ConstraintViolation(RuntimeError):
    """The new warehouse breaks a key, uniqueness, reference or not-null rule."""


def check_constraints(tables: dict[str, DataFrame]) -> None:
    """Refuse publication when any warehouse rule has violations."""
    counts = warehouse.warehouse_constraints(
        tables["dim_date"], tables["dim_source"], tables["dim_topic"],
        tables["fact_content"], tables["fact_trends_daily"],
    )
    bad = [(r["rule"], r["violations"]) for r in counts.where(F.col("violations") > 0).collect()]
    if bad:
        raise ConstraintViolation(f"warehouse rules violated: {bad}")


def current_warehouse(spark: SparkSession, root: str, initial: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Newest published warehouse under ``root``, or ``initial`` before the first load."""
    if versioned.current_load(spark, root) is None:
        return initial
    return {name: versioned.read_current(spark, root, name) for name in WAREHOUSE_TABLES}


def load_warehouse(spark: SparkSession, gold: DataFrame, daily: DataFrame, previous: dict[str, DataFrame],
                   root: str) -> dict[str, DataFrame]:
    """Upsert gold into ``previous`` and publish the five tables under ``root``.

    Dimensions are written first and read back, so fact keys are looked up in
    exactly the published dimension rows. Constraints are checked on the
    written tables before the load is listed. Returns the published tables.
    """
    warehouse.check_required_columns({"content_enriched": gold, "trends_daily": daily})
    load_id = versioned.begin_load(spark, root)
    values = warehouse.dim_value_union(gold, daily)
    out: dict[str, DataFrame] = {}
    out["dim_date"] = versioned.write_table(
        spark, root, "dim_date", load_id, warehouse.dim_date_upsert(previous["dim_date"], values)
    )
    out["dim_source"] = versioned.write_table(
        spark, root, "dim_source", load_id,
        warehouse.dim_source_upsert(previous["dim_source"], gold).drop("is_new"),
    )
    out["dim_topic"] = versioned.write_table(
        spark, root, "dim_topic", load_id,
        warehouse.dim_topic_upsert(previous["dim_topic"], values).drop("is_new"),
    )
    fact_vals = warehouse.fact_values(gold, out["dim_topic"], out["dim_source"])
    out["fact_content"] = versioned.write_table(
        spark, root, "fact_content", load_id,
        warehouse.fact_content_upsert(previous["fact_content"], fact_vals),
    )
    gold_rows = warehouse.gold_trend_rows(daily, out["dim_topic"])
    trends = warehouse.fact_trends_upsert(previous["fact_trends_daily"], previous["dim_topic"], gold_rows)
    out["fact_trends_daily"] = versioned.write_table(
        spark, root, "fact_trends_daily", load_id, trends.select("date_key", "topic_key", "items_count")
    )
    check_constraints(out)
    versioned.commit(spark, root, load_id, note="warehouse load")
    return out


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count (each count is one small job)."""
    rows = [(name, int(df.count())) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
