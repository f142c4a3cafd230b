"""postpulse: sentiment analytics for short social posts on Spark.

The library cleans noisy post text, filters posts by language and tracked
phrases, builds TF-IDF features, trains and evaluates binary classifiers,
scores tables and streams with one saved model, keeps an append-only result
store and reports sentiment counts and shares.  Every step is a DataFrame,
``pyspark.ml`` or Structured Streaming job, so the same code runs on a laptop
and on a large cluster.
"""

__version__ = "0.1.0"
