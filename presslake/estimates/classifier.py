"""Article category classification using naive Bayes over hashed word features.

Training is a single pass that sums word counts per category, and the model size is fixed by the
number of hash buckets. Complement naive Bayes is used to compensate for class imbalance.
"""

from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
)

from presslake.functions.text import tokenize_words
from presslake.sources.scratch import materialize
from presslake.sources.store import Store
from presslake.sources.tables import read_table

PREDICTIONS = "category_predictions"
ACCURACY = "category_model_accuracy"

# Articles whose id is divisible by this are held out from training as the test set.
HOLDOUT_MODULUS = 5

_MODEL_MARKER = "category_model"
_HASH_BUCKETS = 1 << 16


def category_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on labeled articles and predict categories for the held-out and unlabeled ones.

    The model and its accuracy on the held-out articles are stored with the predictions.
    """
    categories = read_table(spark, data_dir, "categories")
    articles = (
        read_table(spark, data_dir, "news")
        .join(categories, "category_id", "left")
        .select(
            "news_id", "title", "body", col("category_name").alias("actual_category")
        )
    )
    is_training = isnotnull("actual_category") & (col("news_id") % HOLDOUT_MODULUS != 0)
    model = train_model(articles.filter(is_training))
    predictions = materialize(
        predict(model, articles.filter(~is_training)).drop("title", "body")
    )

    store = Store(spark, out_dir)
    model_dir = f"models/{uuid4().hex}" if model else None
    if model:
        model.save((store.folder / model_dir).uri)
    store.commit(
        store.table(PREDICTIONS).replace(predictions),
        store.table(ACCURACY).replace(compute_accuracy(predictions)),
        marks={_MODEL_MARKER: model_dir},
    )
    return store.table(PREDICTIONS).read()


def train_model(articles: DataFrame) -> PipelineModel | None:
    """Fit a model on ``title``, ``body`` and ``actual_category``; return None for empty input."""
    categories = articles.select("actual_category").distinct()
    category_names = sorted(name for (name,) in categories.collect())
    if not category_names:
        return None
    label = array_position(lit(category_names), col("actual_category")) - 1
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=1.0, modelType="complement"),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=category_names
        ),
    ]
    return Pipeline(stages=stages).fit(_with_words(articles).withColumn("label", label))


def load_model(store: Store) -> PipelineModel | None:
    """Load the latest model saved by ``category_classifier``, if any, to score new articles."""
    model_dir = store.marks.get(_MODEL_MARKER)
    return PipelineModel.load((store.folder / model_dir).uri) if model_dir else None


def predict(model: PipelineModel | None, articles: DataFrame) -> DataFrame:
    """Add ``predicted_category`` using only ``title`` and ``body``; null if there is no model."""
    if model is None:
        return articles.withColumn("predicted_category", lit(None).cast("string"))
    return model.transform(_with_words(articles)).select(
        *articles.columns, "predicted_category"
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labeled articles and the prediction accuracy on them."""
    correct_count = count_if(col("predicted_category") == col("actual_category"))
    labeled_count = count("actual_category")
    return predictions.agg(
        labeled_count.alias("held_out_articles"),
        try_divide(correct_count, labeled_count).alias("accuracy"),
    )


def _with_words(articles: DataFrame) -> DataFrame:
    return articles.withColumn("words", tokenize_words(concat_ws(" ", "title", "body")))
