"""Jobs of the hashed TF-IDF logistic model: features, training, scoring, evaluation.

``train_hashed_model`` is the trainer end to end; the other jobs expose one
stage each (term counts, IDF weights, class order, scores, coefficients,
reports) so they can be checked and monitored on their own.
"""

from __future__ import annotations

import argparse
import uuid
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.functions.text import normalised_word, pair_text, whitespace_tokens
from sentrel.functions.vectors import vector_entries
from sentrel.operators import metrics
from sentrel.operators.hashed import HashedModel, fit_features, fit_hashed, fit_penalties, verdict, with_text
from sentrel.operators.labels import is_binary_label, label_frequency_order, split_valid
from sentrel.plans.models import hashed_model, hashed_path, save_model
from sentrel.session import data_key, work_path
from sentrel.sources.splits import (EVAL_SPLITS, for_each_split, read_pairs, read_split, scan_split_dir, split_table,
                                    table_path)


def _eval_rows(spark: SparkSession, data_dir: str, splits=EVAL_SPLITS) -> DataFrame:
    return scan_split_dir(spark, data_dir, ("idx", "sentence1", "sentence2", "label", "word"),
                          splits=splits)


# --- features -----------------------------------------------------------------

def whitespace_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's lower-cased white-space tokens, as the hashed model counts them."""
    train = read_split(spark, data_dir, "train").withColumn("text", pair_text())
    return whitespace_tokens(train, "text", "tokens").select("idx", "tokens")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training row, white-space token counts in the 1000 hash buckets (non-zero only)."""
    train = read_split(spark, data_dir, "train").withColumn("text", pair_text())
    counted = HashingTF(inputCol="tokens", outputCol="rawFeatures", numFeatures=1000).transform(
        whitespace_tokens(train, "text", "tokens"))
    return vector_entries(counted, "rawFeatures", "bucket", "count", ["idx"]).select(
        "idx", F.col("bucket").cast("int"), F.col("count").cast("long"))


def hashed_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of every bucket 0..999, learned from labelled training rows."""
    idf = fit_features(read_split(spark, data_dir, "train")).stages[2]
    rows = [(i, int(d), float(w)) for i, (d, w) in
            enumerate(zip(idf.docFreq, idf.idf.toArray().tolist()))]
    return spark.createDataFrame(rows, "bucket int, doc_freq long, idf double")


def hashed_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows' bucket counts times training IDF (stored entries, zeros included)."""
    features = fit_features(read_split(spark, data_dir, "train"))
    featured = features.transform(with_text(read_split(spark, data_dir, "validation")))
    return vector_entries(featured, "features", "bucket", "value", ["idx"]).select(
        "idx", F.col("bucket").cast("int"), "value")


def label_index_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels ranked by frequency (ties by label text): the model's class order."""
    return label_frequency_order(read_split(spark, data_dir, "train"))


def indexed_labels(spark: SparkSession, data_dir: str, set_aside: str | None = None) -> DataFrame:
    """Validation and test labels mapped to the class index learned on training.

    Rows whose label the index does not know (null, -1, ...) are written to a
    set-aside table with the reason instead of failing the job.
    """
    order = label_frequency_order(read_split(spark, data_dir, "train"))
    rows = _eval_rows(spark, data_dir).select("split", "idx", "label")
    tagged = rows.join(F.broadcast(order.select(F.col("label").alias("_l"), "class_index")),
                       F.col("label").cast("string") == F.col("_l"), "left").drop("_l")
    unknown = tagged.filter(F.col("class_index").isNull()).withColumn(
        "reason", F.when(F.col("label").isNull(), F.lit("null_label")).otherwise(F.lit("unknown_label")))
    path = set_aside or work_path(spark, "quarantine", data_key(data_dir), "unknown_labels")
    unknown.drop("class_index").write.mode("overwrite").parquet(path)
    return tagged.filter(F.col("class_index").isNotNull()).select("split", "idx", "label", "class_index")


# --- scoring ------------------------------------------------------------------

def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training pairs and predict the validation pairs, labels decoded."""
    model = hashed_model(spark, data_dir)
    val = read_split(spark, data_dir, "validation")
    return model.score(val).select("idx", "sentence1", "sentence2", "label",
                                   F.col("predicted_label").alias("prediction"))


def hashed_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored: margin and probability toward label 1, decoded predicted label."""
    model = hashed_model(spark, data_dir)
    val = read_split(spark, data_dir, "validation")
    return model.score(val).select("idx", "label", "margin",
                                   F.col("probability_related").alias("probability"),
                                   "predicted_label")


def hashed_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight per bucket (positive favours label 1) and the intercept (bucket null)."""
    model = hashed_model(spark, data_dir)
    weights, intercept = model.coefficients()
    doc_freq = model.idf_model.docFreq
    rows = [(i, int(doc_freq[i]), float(w)) for i, w in enumerate(weights)]
    rows.append((None, None, float(intercept)))
    return spark.createDataFrame(rows, "bucket int, doc_freq long, weight double")


def hashed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, f1 and support of decoded predictions on validation."""
    model = hashed_model(spark, data_dir)
    val = read_split(spark, data_dir, "validation").filter(is_binary_label())
    report = metrics.classification_report(model.score(val), "label", "predicted_label")
    return report.select("label", "precision", "recall", "f1", "support")


def per_word_validation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of decoded predictions on validation per normalised target word."""
    model = hashed_model(spark, data_dir)
    val = read_split(spark, data_dir, "validation",
                     ("idx", "sentence1", "sentence2", "label", "word")).filter(is_binary_label())
    scored = model.score(val)
    return (scored.groupBy(normalised_word("word").alias("word"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg((F.col("predicted_label") == F.col("label")).cast("double")).alias("accuracy")))


def auc_margin_binned(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """Exact AUC of margins and the evaluator's AUC from at most ``num_bins`` bins, per split."""
    model = hashed_model(spark, data_dir)
    rows = _eval_rows(spark, data_dir).filter(is_binary_label())
    scored = model.score(rows).persist()
    try:
        exact = metrics.exact_auc(scored, ["split"], "margin").collect()
        out = []
        for split in EVAL_SPLITS:
            e = next((r for r in exact if r["split"] == split), None)
            n = (e["positives"] + e["negatives"]) if e else 0
            binned = metrics.binned_auc(scored.filter(F.col("split") == split), "margin",
                                        num_bins=num_bins) if n else None
            out.append((split, int(n), e["auc"] if e else None, binned))
    finally:
        scored.unpersist()
    return spark.createDataFrame(out, "split string, rows long, auc_exact double, auc_binned double")


def majority_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on validation and test of always answering the most frequent training label."""
    counts = {r["label"]: r["n"] for r in read_split(spark, data_dir, "train")
              .filter(is_binary_label()).groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    majority = 1 if counts.get(1, 0) > counts.get(0, 0) else 0
    rows = _eval_rows(spark, data_dir).filter(is_binary_label())
    by_split = rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                         F.avg((F.col("label") == majority).cast("double")).alias("accuracy"))
    return for_each_split(by_split, ("rows",)).select(
        "split", F.lit(majority).cast("long").alias("majority_label"), "rows", "accuracy")


def reg_param_sweep(spark: SparkSession, data_dir: str,
                    reg_params: tuple[float, ...] = (0.0, 0.001, 0.01, 0.1, 1.0)) -> DataFrame:
    """Validation AUC and solver iterations of the hashed model for several L2 penalties."""
    val = read_split(spark, data_dir, "validation").filter(is_binary_label()).withColumn(
        "split", F.lit("validation"))
    out = []
    for reg, fitted in zip(reg_params, fit_penalties(read_split(spark, data_dir, "train"), reg_params)):
        auc = metrics.exact_auc(HashedModel(fitted).score(val), ["split"], "margin").first()
        out.append((float(reg), auc["auc"] if auc else None, int(fitted.stages[4].summary.totalIterations)))
    return spark.createDataFrame(out, "reg_param double, auc double, iterations int")


# --- end to end -----------------------------------------------------------------

def train_and_evaluate(spark: SparkSession, train_path: str, validation_path: str,
                       test_path: str, model_path: str | None = None, set_aside_path: str | None = None,
                       show: bool = False) -> DataFrame:
    """The trainer: fit on training rows, save the model, report AUC on validation and test.

    Without ``model_path`` the model goes where later jobs on the same training rows look for it.
    Rows whose label is not 0 or 1 are set aside (written with their reason
    when ``set_aside_path`` is given).  With ``show``, five scored rows per
    split are printed with the decoded prediction.
    """
    columns = ("idx", "sentence1", "sentence2", "label")
    splits = {name: read_pairs(spark, path, columns).withColumn("split", F.lit(name))
              for name, path in (("train", train_path), ("validation", validation_path),
                                 ("test", test_path))}
    kept, aside = {}, []
    for name, df in splits.items():
        k, a = split_valid(df, check_sentences=False)
        kept[name] = k
        aside.append(a)
    if set_aside_path:
        reduce(DataFrame.unionByName, aside).write.mode("overwrite").parquet(set_aside_path)
    train = read_pairs(spark, train_path, columns)
    model = HashedModel(fit_hashed(train))
    save_model(model.model, model_path or hashed_path(train))
    evaluated = reduce(DataFrame.unionByName, [kept[s] for s in EVAL_SPLITS])
    scored = model.score(evaluated).persist()
    try:
        if show:
            for name in EVAL_SPLITS:
                print(f"{name} predictions:")
                (scored.filter(F.col("split") == name).orderBy("idx")
                 .select("idx", "sentence1", "sentence2", "label", "predicted_label").show(5))
        auc = metrics.exact_auc(scored, ["split"], "margin").collect()
    finally:
        scored.unpersist()
    by_split = {r["split"]: r for r in auc}
    out = [(s, int(by_split[s]["positives"] + by_split[s]["negatives"]) if s in by_split else 0,
            by_split[s]["auc"] if s in by_split else None) for s in EVAL_SPLITS]
    return spark.createDataFrame(out, "split string, rows_scored long, auc double")


def train_hashed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """``train_and_evaluate`` over ``data_dir``'s splits, saving below the shared folder."""
    paths = [table_path(data_dir, split_table(s)) for s in ("train", "validation", "test")]
    return train_and_evaluate(
        spark, *paths, set_aside_path=work_path(spark, "quarantine", data_key(data_dir), "training"), show=True)


def model_save_reload_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation margins from the hashed model and from the same model saved and reloaded.

    The reload happens in a new session sharing the application, by path only.
    """
    model = hashed_model(spark, data_dir)
    path = work_path(spark, "models", "reloaded", uuid.uuid4().hex)
    save_model(model.model, path)
    reloaded = HashedModel(PipelineModel.read().session(spark.newSession()).load(path))
    val = read_split(spark, data_dir, "validation").drop("label")
    first = model.score(val).select("idx", "sentence1", "sentence2",
                                    F.col("margin").alias("margin_first"))
    second = reloaded.score(first).select(
        "idx", F.col("margin_first").alias("margin"), F.col("margin").alias("margin_reloaded"))
    return second.withColumn("same", F.col("margin") == F.col("margin_reloaded"))


def predict_pairs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test pair with a verdict, Related or Not Related, from the saved hashed model."""
    model = hashed_model(spark, data_dir)
    test = read_split(spark, data_dir, "test").drop("label")
    return model.score(test).select("idx", "sentence1", "sentence2",
                                    verdict("predicted_label").alias("prediction"))


def write_scored_splits(spark: SparkSession, data_dir: str, output: str | None = None,
                        splits: tuple[str, ...] = EVAL_SPLITS) -> DataFrame:
    """Write predictions partitioned by split, replacing only the partitions written.

    Returns the folder's content after the write.
    """
    model = hashed_model(spark, data_dir)
    path = output or work_path(spark, "scored", data_key(data_dir))
    rows = _eval_rows(spark, data_dir, splits)
    scored = model.score(rows).select("split", "idx", "label",
                                      F.col("probability_related").alias("probability"),
                                      "predicted_label")
    (scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("split").parquet(path))
    return spark.read.parquet(path).select("split", "idx", "label", "probability", "predicted_label")


def main(argv: list[str] | None = None) -> None:
    """Command line: train on three split files, save the model, print AUC per split."""
    parser = argparse.ArgumentParser(description="Train the hashed TF-IDF logistic model.")
    parser.add_argument("--train", required=True)
    parser.add_argument("--validation", required=True)
    parser.add_argument("--test", required=True)
    parser.add_argument("--model", required=True, help="where to save the fitted pipeline")
    parser.add_argument("--set-aside", help="where to write rows with a bad label")
    args = parser.parse_args(argv)
    from sentrel.session import build_session
    spark = build_session("sentrel-train-hashed")
    result = train_and_evaluate(spark, args.train, args.validation, args.test, args.model,
                                args.set_aside, show=True)
    result.show()


if __name__ == "__main__":
    main()
