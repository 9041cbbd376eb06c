"""Checks on the feed and on what was landed from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text
from .conform import ITEM_KEY, content_type_tag
from .ingest import KEY, rebuild_state

BLANKS = " \t\n\x0b\f\r"


def compared_state(state: DataFrame, content: DataFrame) -> DataFrame:
    """Ingest state beside what has landed, with the ``reason`` why a key is lost (NULL if it isn't).

    A key is never_landed if no row of it has landed, and behind if the newest landed
    change is older than the state says. Times are compared in whole seconds, since the
    feed often leaves out the fraction.
    """
    landed = rebuild_state(content).select(*KEY, F.col("updated_at").alias("landed_updated_at"), F.lit(True).alias("has_landed"))
    second = lambda column: F.date_trunc("second", column)
    behind = F.col("updated_at").isNotNull() & (
        F.col("landed_updated_at").isNull() | (second("landed_updated_at") < second("updated_at"))
    )
    reason = F.when(F.col("has_landed").isNull(), "never_landed").when(behind, "behind")
    return state.select(*KEY, "updated_at").join(landed, list(KEY), "left").withColumn("reason", reason).drop("has_landed")


def corrected_state(compared: DataFrame) -> DataFrame:
    """State that lets lost items land again: unlanded keys are dropped, late ones set back."""
    time = F.when(F.col("reason") == "behind", F.col("landed_updated_at")).otherwise(F.col("updated_at"))
    return compared.where(~F.col("reason").eqNullSafe("never_landed")).select(*KEY, time.alias("updated_at"))


def lost_updates(compared: DataFrame) -> DataFrame:
    """One row per lost key, with the stored and the landed time."""
    return (
        compared.where("reason is not null")
        .select(*KEY, "reason", F.col("updated_at").alias("state_updated_at"), "landed_updated_at")
        .distinct()
    )


def listed_sites(snapshots: DataFrame) -> DataFrame:
    """Site names (``listed_name``) in the latest info document that has a list of them."""
    sites = F.try_variant_get(F.try_parse_json("payload"), "$.news_sites", "array<variant>")
    names = F.transform(
        F.filter("sites", lambda site: F.schema_of_variant(site) == "STRING"), lambda site: F.try_variant_get(site, "$", "string")
    )
    latest = snapshots.withColumn("sites", sites).where("sites is not null").select("fetched_at", "snapshot_id", names.alias("names"))
    return latest.agg(F.max_by("names", F.struct("fetched_at", "snapshot_id")).alias("names")).select(F.explode("names").alias("listed_name"))


def site_registry_check(snapshots: DataFrame, current: DataFrame) -> DataFrame:
    """Sites that publish against the listed ones; names match without case and outer white space.

    ``current`` holds current items with ``published_date``. Each exact spelling is counted
    before spellings are put together, so a site with most of the items isn't one group.
    """
    form = lambda name: F.lower(F.trim(F.col(name), F.lit(BLANKS)))
    listed = listed_sites(snapshots).groupBy(form("listed_name").alias("site")).agg(F.min("listed_name").alias("listed_name"))
    publishing = (
        current.where("news_site is not null").groupBy("news_site")
        .agg(F.count(F.lit(1)).alias("items"), F.max("published_date").alias("last_published"))
        .groupBy(form("news_site").alias("site"))
        .agg(F.sum("items").alias("items"), F.count(F.lit(1)).alias("spellings"), F.max("last_published").alias("last_published"))
    )
    return listed.join(publishing, "site", "full").fillna(0, ["items", "spellings"]).select(
        "site", "listed_name", "items", "spellings", "last_published"
    )


def provider_coverage_monthly(content: DataFrame, current: DataFrame) -> DataFrame:
    """Current items per publication month and launch provider, with the launches and events they link to.

    An item covers a provider if any of its landed versions links to a launch or event of it.
    """
    link = lambda x, launch, event: F.struct(x["provider"].alias("provider"), launch.alias("launch_id"), event.alias("event_id"))
    links = F.array(
        F.transform("launches", lambda x: link(x, x["launch_id"], F.lit(None).cast("bigint"))),
        F.transform("events", lambda x: link(x, F.lit(None).cast("string"), x["event_id"])),
    )
    covered = (
        content_type_tag(content)
        .select(*ITEM_KEY, F.explode(F.flatten(F.filter(links, lambda x: x.isNotNull()))).alias("link"))
        .select(*ITEM_KEY, "link.*").where("provider is not null").distinct()
    )
    months = current.where("published_month_str is not null").select(*ITEM_KEY, "published_month_str")
    return covered.join(months, list(ITEM_KEY)).groupBy("published_month_str", "provider").agg(
        F.countDistinct(*ITEM_KEY).alias("items"), F.countDistinct("launch_id").alias("launches"), F.countDistinct("event_id").alias("events")
    )


def _plain_type(value: Column) -> Column:
    """JSON type of a variant; arrays without their elements' types."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind == "OBJECT", "object").when(kind == "ARRAY", "array").otherwise("number")
    )


def json_type(value: Column) -> Column:
    """JSON type of a variant; an array is named after its distinct element types, as in array<null,string>."""
    elements = F.array_sort(F.array_distinct(F.transform(F.try_variant_get(value, "$", "array<variant>"), _plain_type)))
    plain = _plain_type(value)
    return F.when(plain == "array", F.concat(F.lit("array<"), F.array_join(elements, ","), F.lit(">"))).otherwise(plain)


def member_types(items: DataFrame) -> DataFrame:
    """Items per endpoint, run day, member and JSON type; the row with a NULL member counts all items."""
    members = F.try_variant_get(F.try_parse_json("item"), "$", "map<string,variant>")
    return (
        items.where(F.col("item").startswith("{"))
        .select("endpoint", "run_date", F.explode(F.concat(
            F.array(F.struct(F.lit(None).cast("string").alias("member"), F.lit(None).cast("string").alias("json_type"))),
            F.coalesce(F.transform(F.map_entries(members), lambda m: F.struct(m["key"].alias("member"), json_type(m["value"]).alias("json_type"))), F.array()),
        )).alias("m"))
        .groupBy("endpoint", "run_date", "m.member", "m.json_type")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def feed_schema_drift(types: DataFrame) -> DataFrame:
    """``member_types`` (a stored table) with a row "missing" where items lack a member seen anywhere in the feed."""
    names = [row["member"] for row in types.where("member is not null").select("member").distinct().collect()]  # the feed's field names
    found = types.where("member is not null")
    totals = types.where("member is null").select("endpoint", "run_date", "items", F.explode(F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")).alias("member"))
    having = found.groupBy("endpoint", "run_date", "member").agg(F.sum("items").alias("having"))
    missing = totals.join(having, ["endpoint", "run_date", "member"], "left").select(
        "endpoint", "run_date", "member", F.lit("missing").alias("json_type"), (F.col("items") - F.coalesce("having", F.lit(0))).alias("items")
    )
    return found.select(*missing.columns).unionByName(missing.where("items > 0"))


def topic_rule_audit(current: DataFrame) -> DataFrame:
    """For each word of the topic rules, the items whose title it hits, and hits inside longer words only.

    ``moved`` counts the latter items whose topic would be another one if the rules matched
    whole words. All words are counted in one pass, and a word without hits keeps its row.
    """
    title = F.lower("title")
    read = current.where("title is not null").select(
        title.alias("title"), (text.topic(F.col("title")) != text.topic(F.col("title"), whole_words=True)).alias("moves")
    )
    counts = []
    for topic, words in text.TOPIC_RULES:
        for word in words:
            hit = F.contains("title", F.lit(word))
            inside = hit & ~F.col("title").rlike(text.whole_word(word))
            counts.append(F.struct(
                F.lit(word).alias("word"), F.lit(topic).alias("topic"), F.count_if(hit).alias("items"),
                F.count_if(inside).alias("inside_only"), F.count_if(inside & F.col("moves")).alias("moved"),
            ))
    return read.agg(F.array(*counts).alias("words")).select(F.inline("words"))
