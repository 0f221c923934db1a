"""The hashed TF-IDF logistic model.

Stages, all built into Spark ML: white-space tokens, term counts in 1000
MurmurHash3 buckets, IDF ``ln((N+1)/(df+1))`` over training rows, labels
indexed by descending frequency, and a logistic regression with intercept on
standardised features.  By default there is no penalty; ``reg_param`` adds an
L2 penalty.

A class index is not a label: when label 1 is the more frequent class it gets
index 0.  ``HashedModel`` decodes indices back to labels and signs margins
toward label 1, so every score it reports is about label 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentrel.functions.text import pair_text, whitespace_tokenizer
from sentrel.functions.vectors import vector_element
from sentrel.operators.labels import is_binary_label
from sentrel.operators.solver import solver_rows

NUM_FEATURES = 1000
MAX_ITER = 100
TOLERANCE = 1e-6


def counting_stages(num_features: int = NUM_FEATURES) -> list:
    """The stages that learn nothing: tokens and their counts per bucket."""
    return [whitespace_tokenizer("text", "words"),
            HashingTF(inputCol="words", outputCol="rawFeatures", numFeatures=num_features)]


def idf_stage() -> IDF:
    return IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=0)


def with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", pair_text("sentence1", "sentence2"))


def training_rows(train: DataFrame) -> DataFrame:
    """Rows the model learns from: label 0 or 1, repeated rows kept."""
    return with_text(train.filter(is_binary_label("label")))


def term_counts(train: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``rawFeatures, label`` of the rows that the model learns from."""
    return PipelineModel(stages=counting_stages(num_features)).transform(training_rows(train)).select(
        "rawFeatures", "label")


def fit_features(train: DataFrame, num_features: int = NUM_FEATURES) -> PipelineModel:
    """Tokens, counts and IDF weights alone, in one pass over ``train``; no solver runs."""
    return PipelineModel(stages=[*counting_stages(num_features), idf_stage().fit(term_counts(train, num_features))])


def fit_penalties(train: DataFrame, reg_params: tuple[float, ...], num_features: int = NUM_FEATURES,
                  max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> Iterator[PipelineModel]:
    """The model for each penalty strength; all share one pass over the texts.

    Term counts, not texts, are cached while the IDF and the solver pass over
    them, and released afterwards.
    """
    counts = term_counts(train, num_features).persist()
    try:
        shared = Pipeline(stages=[idf_stage(), StringIndexer(inputCol="label", outputCol="indexedLabel")]).fit(counts)
        rows = solver_rows(shared.transform(counts))
        for reg_param in reg_params:
            solver = LogisticRegression(featuresCol="features", labelCol="indexedLabel", maxIter=max_iter,
                                        regParam=reg_param, elasticNetParam=0.0, tol=tol,
                                        standardization=True, fitIntercept=True)
            yield PipelineModel(stages=[*counting_stages(num_features), *shared.stages, solver.fit(rows)])
    finally:
        counts.unpersist()


def fit_hashed(train: DataFrame, num_features: int = NUM_FEATURES, max_iter: int = MAX_ITER,
               reg_param: float = 0.0, tol: float = TOLERANCE) -> PipelineModel:
    """Fit on ``train`` (columns sentence1, sentence2, label)."""
    (model,) = fit_penalties(train, (reg_param,), num_features, max_iter, tol)
    return model


_SCORING_DROP = ("text", "words", "rawFeatures", "features", "rawPrediction", "probability",
                 "prediction")


@dataclass
class HashedModel:
    """A fitted hashed pipeline plus the decoding of its class order."""

    model: PipelineModel

    @property
    def labels(self) -> list[str]:
        return list(self.model.stages[3].labels)

    @property
    def related_index(self) -> int:
        """Class index of label 1."""
        labels = self.labels
        if "1" not in labels:
            raise ValueError("the model never saw label 1 in training")
        return labels.index("1")

    @property
    def logistic(self):
        return self.model.stages[4]

    @property
    def idf_model(self):
        return self.model.stages[2]

    def coefficients(self) -> tuple[list[float], float]:
        """Weights and intercept signed so that positive favours label 1."""
        sign = 1.0 if self.related_index == 1 else -1.0
        lr = self.logistic
        return [sign * w for w in lr.coefficients.toArray().tolist()], sign * lr.intercept

    def transform(self, df: DataFrame) -> DataFrame:
        """Runs the pipeline on any rows; a ``label`` column is carried, never indexed."""
        carried = "__label_carried"
        has_label = "label" in df.columns
        staged = with_text(df.withColumnRenamed("label", carried) if has_label else df)
        out = self.model.transform(staged)
        return out.withColumnRenamed(carried, "label") if has_label else out

    def score(self, df: DataFrame, keep_features: bool = False) -> DataFrame:
        """Adds ``margin`` and ``probability_related`` (toward label 1) and ``predicted_label``.

        A margin of exactly 0 predicts the class with index 0, as the model does.
        """
        i = self.related_index
        sign = 1.0 if i == 1 else -1.0
        decode = F.array(*[F.lit(int(lab)) for lab in self.labels])
        out = (self.transform(df)
               .withColumn("margin", F.lit(sign) * vector_element("rawPrediction", 1))
               .withColumn("probability_related", vector_element("probability", i))
               .withColumn("predicted_label",
                           F.element_at(decode, F.col("prediction").cast("int") + 1).cast("long")))
        drop = [c for c in _SCORING_DROP if not (keep_features and c in ("rawFeatures", "features"))]
        return out.drop(*drop)


def verdict(predicted_label: str = "predicted_label"):
    """``Related`` for label 1, else ``Not Related``."""
    return F.when(F.col(predicted_label) == 1, F.lit("Related")).otherwise(F.lit("Not Related"))
