"""A learned topic classifier for items whose title hits no topic rule.

Items the rules label (launch, science, business, policy) are the training set;
the model reads title and summary tokens (hashed term frequencies weighted by
inverse document frequency) and is a multinomial logistic regression, all
Spark ML stages, so training and scoring are distributed. The words of the rules
are taken out of every text first: the items to predict have none in their titles,
so a model that leaned on them would have learned nothing of use there. A held-out share of
the labelled items measures accuracy; items labelled ``other`` get a predicted
topic and its probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..session import new_run_dir

NUM_FEATURES = 1 << 18
HOLDOUT_FRACTION = 0.2
PREDICTIONS = (
    "content_type string, id long, title string, rule_topic string, predicted_topic string, probability double, split string"
)


def _pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="doc", outputCol="tokens", pattern="[a-z0-9]{3,}", gaps=False, toLowercase=True)
    stop = StopWordsRemover(inputCol="tokens", outputCol="words", stopWords=list(text.STOPWORDS))
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(maxIter=50, regParam=0.01, family="multinomial")
    return Pipeline(stages=[tokens, stop, tf, idf, lr])


def without_rule_words(doc: Column) -> Column:
    """Lower-cased text less every word in which a topic rule's word occurs."""
    rule_words = "|".join(word for _, words in text.TOPIC_RULES for word in words)
    # tried only where a word starts: from every later letter of it the search would be the same again
    return F.regexp_replace(F.lower(doc), rf"(?<![a-z0-9])[a-z0-9]*(?:{rule_words})[a-z0-9]*", " ")


def _docs(gold: DataFrame) -> DataFrame:
    return gold.withColumn("doc", without_rule_words(F.concat_ws(" ", F.col("title"), F.col("summary"))))


def train_and_predict(gold: DataFrame) -> DataFrame:
    """Predicted topic of every rule-less item, plus held-out rows that carry the true topic.

    Output columns: content_type, id, title, rule_topic, predicted_topic,
    probability, split ('holdout' rows have a rule topic to score against;
    'unlabelled' rows are the items the rules call other). Without items to learn from
    there are no rows.
    """
    # read by the indexer, the weights and the model in turn, so it is written once
    path = new_run_dir(gold.sparkSession, "classifier_documents")
    _docs(gold).select("content_type", "id", "title", "topic", "doc").write.parquet(path)
    docs = gold.sparkSession.read.parquet(path)
    labelled = docs.where(F.col("topic") != text.DEFAULT_TOPIC)
    # the split depends only on each item's key, not on row order or partitioning
    split = F.when(
        F.pmod(F.xxhash64("content_type", "id"), F.lit(100)) < int(HOLDOUT_FRACTION * 100), F.lit("holdout")
    ).otherwise(F.lit("train"))
    labelled = labelled.withColumn("split", split)
    train = labelled.where(F.col("split") == "train")
    if train.isEmpty():
        return gold.sparkSession.createDataFrame([], PREDICTIONS)
    indexer = StringIndexer(inputCol="topic", outputCol="label").fit(train)
    model = _pipeline().fit(indexer.transform(train))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_topic", labels=indexer.labels)
    unlabelled = docs.where(F.col("topic") == text.DEFAULT_TOPIC).withColumn("split", F.lit("unlabelled"))
    scored_in = labelled.where(F.col("split") == "holdout").unionByName(unlabelled)
    scored = to_name.transform(model.transform(scored_in))
    return scored.select(
        "content_type", "id", "title",
        F.col("topic").alias("rule_topic"),
        "predicted_topic",
        F.array_max(vector_to_array("probability")).alias("probability"),
        "split",
    )


def holdout_accuracy(predictions: DataFrame) -> float:
    """Share of held-out items whose predicted topic equals the rule topic."""
    h = predictions.where(F.col("split") == "holdout")
    row = h.agg(F.avg((F.col("predicted_topic") == F.col("rule_topic")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")
