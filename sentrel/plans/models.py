"""Models trained once and loaded by every later job.

Jobs ask for "the model trained on these splits". Its path is made from the
content of the training table and the fit's parameters, so a job in any later
application finds the model that was saved before and loads it. Only when
there is none is it fitted, saved, and then loaded. A changed training table has another
path and gets a new fit.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.operators.hashed import HashedModel, fit_hashed
from sentrel.operators.vocab import VocabModel, fit_vocab
from sentrel.session import work_path
from sentrel.sources.splits import read_split

# Written into a model's folder after everything else, so a half-written model is not taken for one.
COMPLETE = "_COMPLETE"


def fingerprint(df: DataFrame) -> tuple[int, str]:
    """Row count and an order-independent sum of row hashes (one aggregation)."""
    row = df.select(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), str(row["h"])


def model_path(train: DataFrame, kind: str, **params: float) -> str:
    """Where the ``kind`` of model fitted on ``train`` with ``params`` is kept below the shared folder."""
    content = f"{fingerprint(train)} {sorted(params.items())}"
    return work_path(train.sparkSession, "models", kind, hashlib.sha1(content.encode()).hexdigest())


def _marker(spark: SparkSession, path: str):
    """File system and path of a model's mark of completion."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, COMPLETE)
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), marker


def save_model(model: PipelineModel, path: str) -> None:
    """Write all fitted stages, replacing any model saved at ``path`` before."""
    model.write().overwrite().save(path)
    files, marker = _marker(SparkSession.active(), path)
    files.create(marker).close()


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline by its path alone."""
    return PipelineModel.load(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether a complete model lies at ``path``."""
    files, marker = _marker(spark, path)
    return files.exists(marker)


def hashed_path(train: DataFrame, reg_param: float = 0.0, max_iter: int = 100) -> str:
    """Where the hashed model fitted on ``train`` is kept."""
    return model_path(train, "hashed", reg_param=reg_param, max_iter=max_iter)


def hashed_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the hashed model for ``data_dir``'s training split, which is fitted first if no job did so before."""
    train = read_split(spark, data_dir, "train")
    path = hashed_path(train)
    if not is_saved(spark, path):
        save_model(fit_hashed(train), path)
    return path


def hashed_model(spark: SparkSession, data_dir: str) -> HashedModel:
    """The saved hashed model for ``data_dir``'s training split."""
    return HashedModel(load_model(hashed_model_path(spark, data_dir)))


def vocab_path(train: DataFrame) -> str:
    """Where the vocabulary model fitted on ``train`` is kept."""
    return model_path(train, "vocab")


def vocab_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the vocabulary model for ``data_dir``'s training split, fitted first if no job did so before."""
    train = read_split(spark, data_dir, "train")
    path = vocab_path(train)
    if not is_saved(spark, path):
        save_model(fit_vocab(train).model, path)
    return path


def vocab_model(spark: SparkSession, data_dir: str) -> VocabModel:
    """The saved vocabulary model for ``data_dir``'s training split."""
    return VocabModel(load_model(vocab_model_path(spark, data_dir)))
