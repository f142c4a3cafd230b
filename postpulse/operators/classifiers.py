"""The sentiment pipeline: tokens, counts, IDF, fixed label order, classifier.

Cleaning stays outside the pipeline, as the batch and stream jobs clean
before they score.  Tokenizing is a SQL stage, so the saved model holds the
exact split the feature queries use.  The label order is fixed ("0" is 0.0,
"4" is 1.0) rather than taken from label frequency, which would invert the
classes whenever positive posts are the majority.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import IDF, ElementwiseProduct, SQLTransformer, StringIndexerModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.tokens import tokenize_sql
from postpulse.operators.features import MIN_DOC_FREQ, count_vectorizer
from postpulse.operators.labelled import TRAINING_LABELS

DEFAULT_SEED = 2000
CLASSIFIER_NAMES = ("linear_svc", "logistic_regression", "boosted_trees", "random_forest")


def tokenizer_stage(text_col: str = "text", tokens_col: str = "words") -> SQLTransformer:
    """The model's word split as a saved SQL stage.

    Null text gets no tokens rather than a null list: a filter on the model's
    output can be merged with the null-text filter in front of it, and the
    optimizer may then evaluate the term counts before the null check.
    """
    tokens = f"coalesce({tokenize_sql(text_col)}, CAST(array() AS array<string>))"
    return SQLTransformer(statement=f"SELECT *, {tokens} AS {tokens_col} FROM __THIS__")


def label_indexer(labels: tuple[str, ...] = TRAINING_LABELS, target_col: str = "target",
                  label_col: str = "label") -> StringIndexerModel:
    """Labels in the given order; an unknown label is an error.  Scoring
    without a target column skips this stage."""
    return StringIndexerModel.from_labels(list(labels), inputCol=target_col, outputCol=label_col,
                                          handleInvalid="error")


def linear_svc(max_iter: int = 100, reg_param: float = 0.1) -> LinearSVC:
    """The project's classifier: intercept, standardization, tol 1e-6, threshold 0."""
    return LinearSVC(maxIter=max_iter, regParam=reg_param, tol=1e-6, fitIntercept=True,
                     standardization=True, threshold=0.0)


def logistic_regression(max_iter: int = 100) -> LogisticRegression:
    """Declared alternative: unregularized logistic regression, threshold 0.5."""
    return LogisticRegression(maxIter=max_iter, regParam=0.0, fitIntercept=True, threshold=0.5)


def boosted_trees(max_iter: int = 100, seed: int = DEFAULT_SEED) -> GBTClassifier:
    """Declared alternative: depth 5, step 0.1, automatic feature subset."""
    return GBTClassifier(maxIter=max_iter, maxDepth=5, stepSize=0.1,
                         featureSubsetStrategy="auto", seed=seed)


def random_forest(num_trees: int = 20, seed: int = DEFAULT_SEED) -> RandomForestClassifier:
    """Declared alternative: depth 5, Gini impurity."""
    return RandomForestClassifier(numTrees=num_trees, maxDepth=5, impurity="gini", seed=seed)


def make_classifier(name: str):
    return {"linear_svc": linear_svc, "logistic_regression": logistic_regression,
            "boosted_trees": boosted_trees, "random_forest": random_forest}[name]()


def feature_pipeline(vocabulary: list[str], text_col: str = "text",
                     min_doc_freq: int = MIN_DOC_FREQ, idf: list[float] | None = None) -> list:
    """Stages from cleaned text to the ``features`` vector.

    With ``idf`` (one weight per vocabulary term, from the document counts
    the vocabulary job already has) the weights are applied as a fixed
    element-wise product and fitting needs no extra pass over the corpus;
    without it an IDF estimator counts documents during the fit.
    """
    weighting = (ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="cv", outputCol="features")
                 if idf is not None else
                 IDF(minDocFreq=min_doc_freq, inputCol="cv", outputCol="features"))
    return [tokenizer_stage(text_col, "words"), count_vectorizer(vocabulary, "words", "cv"), weighting]


ROWS_PER_FIT_PARTITION = 1_000_000
MIN_ROWS_PER_FIT_PARTITION = 50_000
CELLS_PER_TREE_PARTITION = 64_000_000
MIN_CELLS_PER_TREE_PARTITION = 4_000_000


def fit_partitions(train_df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Size the training input: all cores at work, 50,000 to a million posts per partition.

    Every solver iteration is one distributed aggregation over the training
    partitions, so many near-empty partitions only add scheduling and a
    deeper reduction per iteration.  Below 50,000 posts a task takes longer to start than to run.
    """
    n_rows = train_df.count() if n_rows is None else n_rows
    useful = min(train_df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // MIN_ROWS_PER_FIT_PARTITION))
    wanted = max(1, useful, -(-n_rows // ROWS_PER_FIT_PARTITION))
    if wanted < train_df.rdd.getNumPartitions():
        return train_df.coalesce(wanted)
    return train_df


def tree_partitions(features: DataFrame, n_rows: int, n_terms: int) -> DataFrame:
    """Size the input of a tree classifier, which holds a number per post and term, absent terms included.

    A partition is kept in memory as a whole, so its size is bounded in such numbers, not in posts.
    """
    cells = n_rows * n_terms
    useful = min(features.sparkSession.sparkContext.defaultParallelism, -(-cells // MIN_CELLS_PER_TREE_PARTITION))
    wanted, there = max(1, useful, -(-cells // CELLS_PER_TREE_PARTITION)), features.rdd.getNumPartitions()
    return features.coalesce(wanted) if wanted <= there else features.repartition(wanted)


@dataclass
class TrainingFeatures:
    """What classifiers are fitted on, worked out once for all of them."""

    stages: list            # from cleaned text to features and label
    rows: DataFrame         # label, features; persisted
    n_rows: int
    n_terms: int

    def fit(self, classifier) -> PipelineModel:
        """The whole pipeline, from cleaned text to prediction, with this classifier fitted."""
        if isinstance(classifier, (GBTClassifier, RandomForestClassifier)):
            rows = tree_partitions(self.rows, self.n_rows, self.n_terms)
        else:
            rows = fit_partitions(self.rows, self.n_rows)
        return PipelineModel([*self.stages, classifier.fit(rows)])


@contextmanager
def training_features(train_df: DataFrame, vocabulary: list[str], labels: tuple[str, ...] = TRAINING_LABELS,
                      idf: list[float] | None = None, n_rows: int | None = None) -> Iterator[TrainingFeatures]:
    """Features and labels of the training part, kept while classifiers are fitted on them.

    A classifier reads its input two or three times before its first step; without this,
    every text would be split and counted again each time.
    """
    prepared = Pipeline(stages=[*feature_pipeline(vocabulary, idf=idf), label_indexer(labels)]).fit(train_df)
    rows = prepared.transform(train_df).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Counting fills the cache with all tasks at work, before the input is put into fewer partitions.
        counted = rows.count()
        yield TrainingFeatures(prepared.stages, rows, counted if n_rows is None else n_rows, len(vocabulary))
    finally:
        rows.unpersist()


def train(train_df: DataFrame, vocabulary: list[str], classifier=None,
          labels: tuple[str, ...] = TRAINING_LABELS, n_rows: int | None = None,
          idf: list[float] | None = None) -> PipelineModel:
    """Fit counts, IDF, label index and classifier on the training part, sized for ``n_rows`` if given."""
    with training_features(train_df, vocabulary, labels, idf, n_rows) as features:
        return features.fit(classifier if classifier is not None else linear_svc())


def score(df: DataFrame, model: PipelineModel, keep: list[str] | None = None) -> DataFrame:
    """Apply a fitted pipeline; add ``margin`` (or ``probability``) and ``prediction``.

    The margin is the classifier's raw score for class 1.0; a linear SVM
    predicts 1.0 exactly when it is above 0.
    """
    keep = keep if keep is not None else df.columns
    out = model.transform(df)
    extra = []
    if "rawPrediction" in out.columns:
        extra.append(vector_to_array("rawPrediction")[1].alias("margin"))
    if "probability" in out.columns:
        extra.append(vector_to_array("probability")[1].alias("probability"))
    return out.select(*keep, *extra, F.col("prediction"))


def term_weights(model: PipelineModel) -> tuple[list[float], float]:
    """How much one occurrence of each term adds to a linear SVM's margin, in the
    vocabulary's order, and the margin of a text without any known term."""
    weighting = next(stage for stage in model.stages if isinstance(stage, ElementwiseProduct))
    svm = model.stages[-1]
    return (svm.coefficients.toArray() * weighting.getScalingVec().toArray()).tolist(), svm.intercept


def save_model(model: PipelineModel, path: str) -> None:
    """Save every fitted stage, replacing an earlier model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline without refitting."""
    return PipelineModel.load(path)
