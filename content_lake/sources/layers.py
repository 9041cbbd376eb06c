"""Bronze, silver and gold storage layers.

Bronze holds landed item payloads as JSON lines, partitioned by endpoint and
ingestion day, and is only ever appended to. Silver holds the same rows as
Parquet with the same partitioning; a rewrite replaces only the partitions it
writes. Gold holds five unpartitioned Parquet tables, each replaced wholly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.jsontext import nested_to_json

PARTITIONS = ("endpoint", "ingestion_date")
# Each (endpoint, day) partition is spread over this many write tasks, so a day
# holding a large share of the rows is still written in parallel.
WRITE_SPREAD = 16
GOLD_TABLES = (
    "content_enriched", "trends_daily", "trends_monthly",
    "sources_activity_daily", "sources_activity_monthly",
)

# Fixed schema of a landed item: nested members are read as JSON text so that
# arrays of strings and arrays of objects read without conflict.
BRONZE_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("news_site", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("featured", T.BooleanType()),
        T.StructField("authors", T.StringType()),
        T.StructField("launches", T.StringType()),
        T.StructField("events", T.StringType()),
    ]
)


# ---------------------------------------------------------------- bronze

def bronze_write(items: DataFrame, root: str) -> None:
    """Append item JSON texts (columns endpoint, ingestion_date, item) as JSON lines.

    One object per line, UTF-8, non-ASCII characters raw. Rows are clustered by
    partition, spread over a few tasks per partition, so each (endpoint, day)
    folder receives few files. Empty input writes nothing.
    """
    rows = items.select(*PARTITIONS, F.col("item").alias("value"))
    _spread(rows, "value").write.mode("append").partitionBy(*PARTITIONS).text(root)


def _spread(df: DataFrame, *cols: str) -> DataFrame:
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(WRITE_SPREAD))
    return df.repartition(*[F.col(c) for c in PARTITIONS], salt)


def bronze_read_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw bronze lines: endpoint, ingestion_date and the item JSON text; none if nothing has landed."""
    df = spark.read.text(root)
    if "endpoint" not in df.columns:
        return spark.createDataFrame([], "endpoint string, ingestion_date date, item string")
    return df.select(
        F.col("endpoint").cast("string"), F.col("ingestion_date").cast("date"), F.col("value").alias("item")
    )


def bronze_scan(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """One landing day of bronze for every endpoint, with the fixed item schema.

    The day is a partition filter, so only that day's folders are listed and
    read. An endpoint with nothing that day is simply absent.
    """
    return bronze_scan_all(spark, root).where(F.col("ingestion_date") == F.lit(run_date).cast("date"))


def bronze_scan_all(spark: SparkSession, root: str) -> DataFrame:
    """Every landed day of bronze with the fixed item schema."""
    raw = bronze_read_items(spark, root)
    parsed = raw.withColumn("_f", F.from_json("item", BRONZE_ITEM_SCHEMA))
    return parsed.select(
        F.trim(F.col("_f.id")).cast("bigint").alias("id"),
        "endpoint",
        *[F.col(f"_f.{c}").alias(c) for c in BRONZE_ITEM_SCHEMA.fieldNames() if c != "id"],
        "ingestion_date",
    )


def bronze_scan_inferred(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """One landing day of bronze with every member its lines hold, typed as Spark infers it.

    For members that the fixed schema lacks. Inference reads the day's lines once more, and
    types can differ from day to day, so ``bronze_scan`` stays the usual way to read. Nested
    authors, launches and events are JSON text as there; a day without lines gives no rows.
    """
    if not run_date:
        raise ValueError("run_date is required")
    try:
        day = spark.read.option("basePath", root).json(f"{root}/endpoint=*/ingestion_date={run_date}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], "endpoint string, ingestion_date date")
        raise
    return nested_to_json(day.withColumns({"endpoint": F.col("endpoint").cast("string"), "ingestion_date": F.col("ingestion_date").cast("date")}))


def day_of(history: DataFrame, run_date: str) -> DataFrame:
    """Rows of one landing day of a landed-items table, nested columns as JSON text."""
    if not run_date:
        raise ValueError("run_date is required")
    return nested_to_json(history.where(F.col("ingestion_date") == F.lit(run_date).cast("date")))


# ---------------------------------------------------------------- silver

def silver_write(df: DataFrame, root: str) -> None:
    """Write rows partitioned by endpoint and day, replacing only the partitions written."""
    (
        _spread(df, *[c for c in df.columns if c in ("id", "title", "updated_at")] or df.columns[:1])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*PARTITIONS)
        .parquet(root)
    )


def silver_refresh(day_rows: DataFrame, root: str, run_date: str) -> None:
    """Convert one landing day to silver; a rerun replaces that day's partitions only."""
    if not run_date:
        raise ValueError("run_date is required")
    silver_write(day_rows.where(F.col("ingestion_date") == F.lit(run_date).cast("date")), root)


def silver_read(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Silver as written, with the columns of ``schema``; no rows if nothing was written."""
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def silver_scan(spark: SparkSession, root: str) -> DataFrame:
    """All silver history of every endpoint in one table, nested columns as JSON text.

    Columns that an endpoint lacks are NULL. No data at all is a FileNotFoundError.
    """
    try:
        history = spark.read.option("mergeSchema", "true").parquet(root)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"no silver data under {root}") from error
        raise
    return combined(history.withColumn("ingestion_date", F.col("ingestion_date").cast("date")))


def combined(history: DataFrame) -> DataFrame:
    """Landed rows of all endpoints with nested columns as JSON text; an empty history is an error."""
    if history.isEmpty():
        raise FileNotFoundError("no endpoint has silver data")
    return nested_to_json(history)


# ---------------------------------------------------------------- gold

def gold_write(spark: SparkSession, content: DataFrame, root: str, build_counts) -> dict[str, int]:
    """Write content_enriched, then the four count tables computed from the written table.

    Enrichment runs once: the counts read the Parquet just written, which also
    cuts the lineage. Each table replaces its previous version wholly. Returns
    row counts read back.
    """
    content.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/content_enriched")
    written = spark.read.parquet(f"{root}/content_enriched")
    for name, df in build_counts(written).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return {name: spark.read.parquet(f"{root}/{name}").count() for name in GOLD_TABLES}


def gold_read(spark: SparkSession, root: str, name: str = "content_enriched") -> DataFrame:
    return spark.read.parquet(f"{root}/{name}")


def gold_scan(spark: SparkSession, root: str) -> DataFrame:
    """Enriched content for the warehouse load, publication dates as calendar days."""
    g = gold_read(spark, root)
    return g.select(
        "content_type", "id", F.col("published_date").cast("date").alias("published_date"), "topic",
        "news_site", "title", "summary", "keyword_list", "entities",
    )
