"""sentrel: sentence-pair relatedness analytics on Spark.

The package trains and serves a classifier that decides whether two sentences
use a target word with the same meaning, and runs the data work around it:
profiling and validating labelled pairs, building hashed and vocabulary
TF-IDF features, fitting logistic-regression models, scoring tables and
request streams, and evaluating with ROC AUC and per-class reports.

Layout:

- ``sources``   readers and writers for the split tables, the request log and models
- ``functions`` column expressions: text joining, tokens, JSON request decoding
- ``operators`` DataFrame-to-DataFrame building blocks: features, metrics, joins, sketches
- ``plans``     named jobs over a folder of tables, each returning a DataFrame
- ``streaming`` Structured Streaming jobs over the request log
"""

__version__ = "0.1.0"
