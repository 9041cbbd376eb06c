"""Landed API response pages: quarantine, unpacking and item fields.

A page row holds one raw response body. Parsing is JVM-side ``from_json`` with
a corrupt-record column, so unreadable bodies are detected without a Python
worker and without failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_run_dir

_ENVELOPE = T.StructType(
    [
        T.StructField("results", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)
# Item members read as text keep the raw JSON of nested values whatever their shape.
ITEM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("news_site", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("featured", T.BooleanType()),
        T.StructField("authors", T.StringType()),
        T.StructField("launches", T.StringType()),
        T.StructField("events", T.StringType()),
    ]
)

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PAGE_COLUMNS = ("page_id", "fetch_id", "endpoint", "run_date", "page")
ARRIVAL_ORDER = ("run_date", "fetch_id", "page", "pos")


def _parsed(pages: DataFrame) -> DataFrame:
    """Pages with ``results``, the JSON texts of its items, and ``_is_object`` for a body that is one JSON object."""
    env = F.from_json(
        "body", _ENVELOPE, {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}
    )
    # Followed by a text that no body contains, a body is one of exactly two elements. One with
    # anything before or after its object doesn't parse, or ends the array early.
    last = F.sha2("body", 256)
    alone = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), last, F.lit('"]')), T.ArrayType(T.StringType()), _STRICT)
    is_object = F.coalesce(
        (F.size(alone) == 2) & (F.get(alone, F.lit(1)) == last) & F.get(alone, F.lit(0)).startswith("{"), F.lit(False)
    )
    # read as text, a string and the JSON that it holds look the same; as a variant they don't
    variants = F.try_variant_get(F.try_parse_json("body"), "$.results", "array<variant>")
    texts = F.when(
        F.col("_is_object") & F.col("_variants").isNotNull(), F.from_json(F.col("_env.results"), T.ArrayType(T.StringType()))
    )
    quoted = F.zip_with("_texts", "_variants", lambda text, variant: F.when(
        F.schema_of_variant(variant) == "STRING", F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)
    ).otherwise(text))
    return (
        pages.withColumns({"_env": env, "_is_object": is_object, "_variants": variants})
        .withColumn("_texts", texts)
        .withColumn("results", quoted)
        .drop("_env", "_variants", "_texts")
    )


def retry_copies(pages: DataFrame) -> DataFrame:
    """page_id of every retried download, as a written table.

    A retried download is a later copy of the same (fetch_id, page); the earliest
    fetched_at (then the smallest page_id) is the original. Bodies play no part, so they are
    never shuffled for this, and as the few ids are written, Spark knows their size when it
    joins them with the pages.
    """
    landed = F.struct("fetched_at", "page_id")
    original = F.min(landed).over(Window.partitionBy("fetch_id", "page"))
    copies = pages.select("fetch_id", "page", "fetched_at", "page_id").where(F.col("page_id").isNotNull())
    copies = copies.withColumn("_later", landed > original).where("_later").select("page_id")
    path = new_run_dir(pages.sparkSession, "retry_copies")
    copies.write.parquet(path)
    return pages.sparkSession.read.schema(copies.schema).parquet(path)


def _fault() -> Column:
    """Why a parsed page can't be ingested: malformed or no_results; NULL if it can."""
    return F.when(~F.col("_is_object"), F.lit("malformed")).when(F.col("results").isNull(), F.lit("no_results"))


def stated_count(body: Column) -> Column:
    """Number of items that a response says the feed holds; NULL unless it is a whole number."""
    count = F.try_variant_get(F.try_parse_json(body), "$.count", "variant")
    number = F.when(F.schema_of_variant(count).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(count, "$", "double"))
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def page_faults(pages: DataFrame) -> DataFrame:
    """Every stored page, retried copies included, with its ``fault`` and ``stated_count`` in place of its body."""
    told = (*PAGE_COLUMNS, "fetched_at")
    count = F.when(F.col("_is_object"), stated_count(F.col("body")))
    return _parsed(pages.select(*told, "body")).select(*told, _fault().alias("fault"), count.alias("stated_count"))


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Pages set aside from ingestion, one row per page with its reason: retry_copy, malformed or no_results."""
    copies = retry_copies(pages).withColumn("_copy", F.lit(True))
    told = ("page_id", "fetch_id", "endpoint", "page")
    reason = F.when(F.col("_copy"), F.lit("retry_copy")).otherwise(F.col("_fault"))
    read = _parsed(pages.select(*told, "body")).select(*told, _fault().alias("_fault"))
    return read.join(copies, "page_id", "left").select(*told, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_write(quarantined: DataFrame, root: str) -> None:
    """Store quarantined pages with their reason as the side table at ``root``."""
    quarantined.write.mode("overwrite").parquet(root)


def kept_pages(pages: DataFrame) -> DataFrame:
    """Pages that ingestion reads, with their parsed ``results`` array of item JSON texts."""
    originals = pages.join(retry_copies(pages), "page_id", "left_anti").select(*pages.columns)
    return _parsed(originals).where(F.col("results").isNotNull()).drop("_is_object", "body")


def unpack(pages_with_results: DataFrame) -> DataFrame:
    """One row per element of ``results`` with its 0-based ``pos`` and JSON text ``item``."""
    cols = [c for c in pages_with_results.columns if c != "results"]
    return pages_with_results.select(*cols, F.posexplode("results").alias("pos", "item"))


def page_unpack(pages: DataFrame) -> DataFrame:
    """Items of every readable page, retried copies included, in arrival order columns."""
    parsed = _parsed(pages.select(*PAGE_COLUMNS, "body")).where(F.col("results").isNotNull())
    return unpack(parsed.select(*PAGE_COLUMNS, "results")).select(*PAGE_COLUMNS, "pos", "item")


def item_fields(item: Column) -> Column:
    """Struct of an item's members; nested and non-string members come back as JSON text."""
    return F.from_json(item, ITEM_SCHEMA)


def item_id(id_text: Column) -> Column:
    """Item id from a JSON number or a string of decimal digits."""
    return F.trim(id_text).cast("bigint")
