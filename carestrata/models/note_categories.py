"""Classify notes with a model trained on manual labels, to handle abbreviations and typos that keyword rules miss."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from carestrata.clinical.notes import CATEGORIES, classify
from carestrata.feeds import SEQ
from carestrata.models.classifier import (
    TEST,
    TRAIN,
    concat_tokens,
    assign_split,
    token,
    make_hashing_tf,
)
from carestrata.operators.joins import join_skewed
from carestrata.workspace import materialize

NGRAM_LENGTH = 4


def predict_categories(notes: DataFrame, test_from: date) -> DataFrame:
    """Return each note's ``split``, ``predicted_category`` and, as a baseline, ``keyword_category``.

    Naive Bayes is trained on labelled notes dated before ``test_from``, using only the title. Titles are heavily
    duplicated, so it is fitted on distinct titles weighted by count and predicts each title once. If there is no
    training data, predictions fall back to the keyword rules.
    """
    is_labelled = col("expected_category").isin(*CATEGORIES)
    # Strip ward and bay numbers, which do not help predict the category.
    title = regexp_replace(
        lower(concat_ws("", lit(" "), "note_category", lit(" "))), r"[^\p{L}&]+", " "
    )
    examples = materialize(
        classify(notes).select(
            SEQ,
            "expected_category",
            assign_split(is_labelled, col("note_date") >= test_from).alias("split"),
            col("predicted_category").alias("keyword_category"),
            title.alias("title"),
        ),
        "note-examples",
    )
    train = examples.filter(col("split") == TRAIN)
    labels = sorted(
        label for (label,) in train.select("expected_category").distinct().collect()
    )
    if not labels:
        return examples.drop("title").withColumn(
            "predicted_category", col("keyword_category")
        )

    features = ["title", "keyword_category"]
    label_index = (array_position(lit(labels), col("expected_category")) - 1).alias(
        "label"
    )
    nb = NaiveBayes(weightCol="count", smoothing=0.1)
    model = Pipeline(stages=[make_hashing_tf(), nb]).fit(
        _with_tokens(train.groupBy(*features, label_index).count())
    )
    predictions = model.transform(
        _with_tokens(examples.select(*features).distinct())
    ).select(
        *features,
        lit(labels)[col("prediction").cast("int")].alias("predicted_category"),
    )
    return join_skewed(examples, predictions, features).select(
        SEQ, "expected_category", "split", "keyword_category", "predicted_category"
    )


def _with_tokens(titles: DataFrame) -> DataFrame:
    """Add ``tokens``: overlapping character n-grams, which are robust to typos, and the keyword-based category."""
    ngrams = regexp_extract_all("title", lit(f"(?=(.{{{NGRAM_LENGTH}}}))"))
    return titles.withColumn(
        "tokens",
        concat_tokens(ngrams, array(token("keywords", col("keyword_category")))),
    )


def held_out_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the accuracy of the ``model`` and of the ``keywords`` baseline on the test split."""
    prediction_cols = {"model": "predicted_category", "keywords": "keyword_category"}
    accuracies = [
        avg((col(prediction_col) == col("expected_category")).cast("double")).alias(
            name
        )
        for name, prediction_col in prediction_cols.items()
    ]
    return predictions.filter(col("split") == TEST).agg(*accuracies).first().asDict()
