"""A model that compares how two sentences use their target word.

The other models read both sentences as one text, so they cannot tell whether
a word stands in one sentence or in both. This one looks at what the sentences
have in common besides the target word: how many words, how rare they are in
the training text, and which ones. Order makes no difference, neither of the
sentences nor of the words in them.

    python -m sentrel.plans.context_model --data data/ --model hdfs:///models/pairs-context
"""

from __future__ import annotations

import argparse

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.functions.text import normalised_word, word_token_array
from sentrel.functions.vectors import vector_element
from sentrel.operators import metrics
from sentrel.operators.labels import is_binary_label
from sentrel.operators.solver import solver_rows
from sentrel.plans.models import load_model, model_path, save_model
from sentrel.session import build_session
from sentrel.sources.splits import EVAL_SPLITS, REQUIRED_COLUMNS, for_each_split, read_split, scan_split_dir

COLUMNS = (*REQUIRED_COLUMNS, "word")
NUM_FEATURES = 1 << 12
PENALTY = 0.01
# Shares of common words, beside the weights of the words themselves. The sum of weights grows with each rare word shared.
COMPARE = """
SELECT *, double(size(common)) AS n_common, size(common) / greatest(size(array_union(first, second)), 1) AS overlap,
       size(common) / greatest(least(size(first), size(second)), 1) AS cover
FROM (SELECT *, array_intersect(first, second) AS common FROM __THIS__)
"""


def usable(pairs: DataFrame) -> DataFrame:
    """Rows with label 0 or 1 and both sentences."""
    return pairs.filter(is_binary_label() & F.col("sentence1").isNotNull() & F.col("sentence2").isNotNull())


def with_contexts(pairs: DataFrame) -> DataFrame:
    """Add ``first`` and ``second``: each sentence's distinct words without forms of the target word."""
    word = F.coalesce(normalised_word("word"), F.lit(""))

    def context(sentence: str):
        words = F.array_distinct(word_token_array(F.coalesce(F.col(sentence), F.lit(""))))
        return F.filter(words, lambda w: (word == "") | ~w.startswith(word))

    return pairs.withColumns({"first": context("sentence1"), "second": context("sentence2")})


def fit_context(train: DataFrame) -> PipelineModel:
    """Fit on ``word, sentence1, sentence2, label``; only term weights and coefficients reach Spark's driver."""
    rows = with_contexts(usable(train)).select("first", "second", F.col("label").cast("double").alias("target")).persist()
    try:
        return Pipeline(stages=[
            SQLTransformer(statement=COMPARE),
            HashingTF(inputCol="common", outputCol="common_counts", numFeatures=NUM_FEATURES, binary=True),
            IDF(inputCol="common_counts", outputCol="common_weights"),
            VectorAssembler(inputCols=["n_common", "overlap", "cover", "common_weights"], outputCol="compared"),
            LogisticRegression(featuresCol="compared", labelCol="target", regParam=PENALTY, family="binomial"),
        ]).fit(solver_rows(rows))
    finally:
        rows.unpersist()


def score_context(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``related_score``, the probability of label 1. A null sentence counts as empty."""
    return (model.transform(with_contexts(pairs)).withColumn("related_score", vector_element("probability", 1))
            .select(*pairs.columns, "related_score"))


def train_and_evaluate(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Fit on the training split, replace the model at ``path``, and report each other split's AUC.

    ``auc`` is null where a split or the training rows lack a label; then no model is saved.
    """
    train = read_split(spark, data_dir, "train", COLUMNS)
    tested = usable(scan_split_dir(spark, data_dir, COLUMNS, EVAL_SPLITS))
    fitted = usable(train).select("label").distinct().count() == 2
    if fitted:
        save_model(fit_context(train), path)
    scored = score_context(load_model(path), tested) if fitted else tested.withColumn("related_score", F.lit(0.0))
    found = metrics.exact_auc(scored, ["split"], "related_score").withColumns({
        "rows": F.col("positives") + F.col("negatives"), "auc": F.when(F.lit(fitted), F.col("auc"))})
    return for_each_split(found.select("split", "rows", "positives", "auc"), ("rows", "positives"))


def train_context_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the context model, save it, and report its AUC on validation and test."""
    path = model_path(read_split(spark, data_dir, "train", COLUMNS), "context", penalty=PENALTY, features=NUM_FEATURES)
    return train_and_evaluate(spark, data_dir, path)


def main(argv: list[str] | None = None) -> None:
    """Command line: train, save and evaluate the context model."""
    parser = argparse.ArgumentParser(description="Train the model that compares the contexts of the target word.")
    parser.add_argument("--data", required=True, help="folder with <split>_pairs.parquet tables")
    parser.add_argument("--model", required=True, help="where to save the fitted pipeline")
    args = parser.parse_args(argv)
    train_and_evaluate(build_session("sentrel-train-context"), args.data, args.model).show()


if __name__ == "__main__":
    main()
