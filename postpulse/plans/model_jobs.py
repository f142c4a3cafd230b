"""Training, evaluation and batch scoring jobs.

The training job always fits anew and saves the model as a new version in a lasting
folder.  Scoring jobs load the newest version, whichever application saved it; only
if there is none do they train one first.  Jobs that compare classifiers share
the fitted ones within a session.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import classifiers as clf
from postpulse.operators.cleaning import clean, with_original
from postpulse.operators.labelled import TRAINING_LABELS, split_bucket, write_quarantine
from postpulse.operators.posts import missing_posts, place_json, to_store_records
from postpulse.operators.reports import accuracy, confusion, sentiment_share
from postpulse.operators.results import quarantine_unscorable, scorable_results, to_documents, valid_results
from postpulse.plans.corpus import forget_corpus, learn_terms, prepared_corpus
from postpulse.plans.post_jobs import posts_to_score
from postpulse.session import fresh_dir, path_in, shared_dir
from postpulse.sources.store import append_results, read_if_exists, read_store
from postpulse.sources.tables import read_table


@dataclass
class FittedModel:
    name: str
    model: PipelineModel


_FITTED: dict[tuple, FittedModel] = {}


def _key(spark: SparkSession, data_dir: str, name: str) -> tuple:
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), name)


def models_folder(spark: SparkSession, data_dir: str) -> str:
    """Where models fitted on ``data_dir`` are kept unless a caller names a folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return path_in(shared_dir(spark), "models", tag)


def vocabulary_path(model_path: str) -> str:
    """Where the vocabulary of a saved model, with its counts, lies."""
    return f"{model_path}-vocabulary"


def save_version(spark: SparkSession, model: PipelineModel, vocabulary: DataFrame, models: str) -> str:
    """Save a model and its vocabulary below ``models`` and list it as the newest; nothing is removed."""
    path = path_in(models, uuid.uuid4().hex)
    clf.save_model(model, path)
    vocabulary.write.parquet(vocabulary_path(path))
    (spark.range(1).select(F.current_timestamp().alias("saved_at"), F.lit(path).alias("path"))
     .write.mode("append").parquet(path_in(models, "versions")))
    return path


def newest_version(spark: SparkSession, models: str) -> str | None:
    """The folder of the model saved last, or None."""
    versions = read_if_exists(spark, path_in(models, "versions"), "saved_at timestamp, path string")
    return None if versions is None else versions.agg(F.max_by("path", "saved_at")).first()[0]


def fitted_model(spark: SparkSession, data_dir: str, name: str = "linear_svc") -> FittedModel:
    """The pipeline with classifier ``name``, fitted on the training part once."""
    key = _key(spark, data_dir, name)
    if key not in _FITTED:
        prepared = prepared_corpus(spark, data_dir)
        model = clf.train(prepared.part("train"), prepared.terms, clf.make_classifier(name),
                          n_rows=prepared.n_train, idf=prepared.idf)
        _FITTED[key] = FittedModel(name, model)
    return _FITTED[key]


def fit_missing_models(spark: SparkSession, data_dir: str) -> None:
    """Fit the declared classifiers that this session has not fitted yet, on features worked out once."""
    missing = [name for name in clf.CLASSIFIER_NAMES if _key(spark, data_dir, name) not in _FITTED]
    if not missing:
        return
    prepared = prepared_corpus(spark, data_dir)
    with clf.training_features(prepared.part("train"), prepared.terms, idf=prepared.idf) as features:
        def fit(name: str) -> FittedModel:
            return FittedModel(name, features.fit(clf.make_classifier(name)))

        # Most steps of a fit are short jobs, so the fits run side by side to keep the cores busy.
        with ThreadPoolExecutor(len(missing)) as pool:
            for fitted in pool.map(inheritable_thread_target(spark)(fit), missing):
                _FITTED[_key(spark, data_dir, fitted.name)] = fitted


def train_new_version(spark: SparkSession, data_dir: str, models: str | None = None) -> str:
    """Fit the sentiment model on the corpus as it is now and save it."""
    forget_corpus(spark, data_dir)
    for name in clf.CLASSIFIER_NAMES:
        _FITTED.pop(_key(spark, data_dir, name), None)
    return save_version(spark, fitted_model(spark, data_dir).model, prepared_corpus(spark, data_dir).vocabulary,
                        models or models_folder(spark, data_dir))


def saved_model_path(spark: SparkSession, data_dir: str, models: str | None = None) -> str:
    """The newest saved model; trained now if none was saved yet."""
    return (newest_version(spark, models or models_folder(spark, data_dir))
            or train_new_version(spark, data_dir, models))


def validation_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """post_id, label and the classifier's outputs for the validation part."""
    prepared = prepared_corpus(spark, data_dir)
    model = fitted_model(spark, data_dir, name).model
    return clf.score(prepared.part("validation"), model, keep=["post_id", "label"])


def train_sentiment_model_job(spark: SparkSession, data_dir: str, models: str | None = None,
                              quarantine: str | None = None) -> DataFrame:
    """Quarantine unusable rows, fit the linear SVM, save it, report accuracy.

    ``models`` is the folder that scoring jobs load from and ``quarantine`` a new one for
    rejected rows; both lie in the shared folder by default.
    """
    raw = read_table(spark, data_dir, "training_posts")
    write_quarantine(raw, quarantine or fresh_dir(spark, "quarantine/training_posts"), TRAINING_LABELS)
    train_new_version(spark, data_dir, models)
    prepared = prepared_corpus(spark, data_dir)
    scored = validation_predictions(spark, data_dir, "linear_svc")
    n_train = F.lit(prepared.n_train).cast("bigint").alias("n_train")
    return accuracy(scored).select(n_train, F.col("n_total").alias("n_validation"),
                                   "n_correct", "accuracy_pct")


REG_PARAMS = (0.01, 0.1, 1.0)
FOLDS = 3
ROWS_FITTED_AT_ONCE = 20_000_000


def tune_sentiment_model_job(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """Choose the linear SVM's regularization by cross-validation and save the chosen model.

    Each fold is predicted by models whose terms, weights and classifier come from the
    other folds alone.  The candidate with the most right predictions (the stronger
    regularization on a tie) is fitted on the whole training part, measured on the test
    part and saved as the newest version in ``models``, which scoring jobs load.
    """
    prepared = prepared_corpus(spark, data_dir)
    fold = split_bucket() % FOLDS
    found = []
    for held_out in range(FOLDS):
        rest = prepared.part("train").where(fold != held_out)
        known = learn_terms(rest)
        with clf.training_features(rest, known.terms, idf=known.idf) as features:
            def try_out(reg_param: float) -> tuple[float, int, int]:
                model = features.fit(clf.linear_svc(reg_param=reg_param))
                got = accuracy(clf.score(prepared.part("train").where(fold == held_out), model, ["label"])).first()
                return reg_param, got.n_total, got.n_correct

            # On a small corpus each solver step is one short job, so the fits run side by side to keep the
            # cores busy.  On a large one each keeps them busy alone, and together they would not fit in memory.
            at_once = min(len(REG_PARAMS), max(1, ROWS_FITTED_AT_ONCE // max(1, known.n_train)))
            with ThreadPoolExecutor(at_once) as pool:
                found += pool.map(inheritable_thread_target(spark)(try_out), REG_PARAMS)
        known.vocabulary.unpersist()
    n_scored = {r: sum(n for reg_param, n, _ in found if reg_param == r) for r in REG_PARAMS}
    n_correct = {r: sum(n for reg_param, _, n in found if reg_param == r) for r in REG_PARAMS}
    chosen = max(REG_PARAMS, key=lambda reg_param: (n_correct[reg_param], reg_param))
    model = clf.train(prepared.part("train"), prepared.terms, clf.linear_svc(reg_param=chosen),
                      n_rows=prepared.n_train, idf=prepared.idf)
    save_version(spark, model, prepared.vocabulary, models or models_folder(spark, data_dir))
    tested = accuracy(clf.score(prepared.part("test"), model, ["label"])).first().accuracy_pct
    rows = [(r, n_scored[r], n_correct[r], 100.0 * n_correct[r] / n_scored[r] if n_scored[r] else None,
             r == chosen, tested if r == chosen else None) for r in REG_PARAMS]
    return spark.createDataFrame(rows, "reg_param double, n_scored long, n_correct long, accuracy_pct double, "
                                       "chosen boolean, test_accuracy_pct double")


def saved_vocabulary(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """The terms that the newest saved model knows, with their counts in its training rows."""
    return spark.read.parquet(vocabulary_path(saved_model_path(spark, data_dir, models)))


def model_term_weights_job(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """What each term adds to the saved model's margin; the row without a term is the intercept."""
    path = saved_model_path(spark, data_dir, models)
    weights, intercept = clf.term_weights(clf.load_model(path))
    # One number per vocabulary term comes from the driver, which holds the model anyway.
    by_index = spark.createDataFrame(list(enumerate(weights)), "term_index int, weight double")
    terms = spark.read.parquet(vocabulary_path(path)).join(by_index, "term_index")
    base = spark.createDataFrame([(None, None, intercept)], "term string, doc_count long, weight double")
    return terms.select("term", "doc_count", "weight").unionByName(base)


def fit_linear_svc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows with the linear SVM's margin and prediction."""
    return validation_predictions(spark, data_dir, "linear_svc").select(
        "post_id", "label", "margin", "prediction")


def fit_logistic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows with the logistic model's probability of 1.0 and prediction."""
    return validation_predictions(spark, data_dir, "logistic_regression").select(
        "post_id", "label", "probability", "prediction")


def fit_boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows with the boosted trees' prediction."""
    return validation_predictions(spark, data_dir, "boosted_trees").select(
        "post_id", "label", "prediction")


def fit_random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows with the random forest's prediction."""
    return validation_predictions(spark, data_dir, "random_forest").select(
        "post_id", "label", "prediction")


def validation_confusion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (label, prediction) of the linear SVM with its accuracy."""
    return confusion(fit_linear_svc_job(spark, data_dir))


def compare_classifiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy of the four declared classifiers on one split."""
    fit_missing_models(spark, data_dir)
    parts = []
    for name in clf.CLASSIFIER_NAMES:
        acc = accuracy(validation_predictions(spark, data_dir, name))
        parts.append(acc.select(F.lit(name).alias("model"), F.col("n_total").alias("n_validation"),
                                "n_correct", "accuracy_pct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaned_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, original and cleaned text of every crawled post that cleaning keeps."""
    crawl = read_table(spark, data_dir, "crawl_posts").select("id", "text")
    return clean(with_original(crawl))


def score_posts_job(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """Every cleaned crawled post with the saved model's margin and prediction."""
    model = clf.load_model(saved_model_path(spark, data_dir, models))
    return clf.score(cleaned_crawl(spark, data_dir), model, keep=["id", "orig_text", "text"])


def score_crawl_share_job(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """Positive and negative counts and shares of the scored crawl, one pass."""
    return sentiment_share(score_posts_job(spark, data_dir, models))


def model_save_load_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model, load it back and count rows scored identically.

    Both models score the same rows in one plan: the first model's outputs
    are renamed and the loaded model scores on top, so no join is needed.
    """
    fitted = fitted_model(spark, data_dir, "linear_svc")
    path = fresh_dir(spark, "models/roundtrip")
    clf.save_model(fitted.model, path)
    clf.save_model(fitted.model, path)  # saving again replaces the earlier copy
    loaded = clf.load_model(path)
    rows = cleaned_crawl(spark, data_dir).select("id", "text")
    first = clf.score(rows, fitted.model, keep=["id", "text"]).select(
        "id", "text", F.col("margin").alias("margin_a"), F.col("prediction").alias("prediction_a"))
    both = clf.score(first, loaded, keep=["margin_a", "prediction_a"])
    same = (F.col("margin") == F.col("margin_a")) & (F.col("prediction") == F.col("prediction_a"))
    return both.agg(F.count(F.lit(1)).cast("bigint").alias("n_scored"),
                    F.count_if(same).cast("bigint").alias("n_same"))


def backfill_store_from_crawl_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Score the crawl in batch and append each result to a result store.

    ``store`` may be one that the scoring stream fills; by default it is a new one.
    """
    store = store or fresh_dir(spark, "store/results")
    records = to_store_records(score_posts_job(spark, data_dir), id_col="id")
    append_results(records, store)
    return read_store(spark, store)


def recover_missed_posts_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Score the posts that the scoring stream should have stored but did not, and store them.

    A post counts as stored if a valid result document or a row of ``store`` (by default
    a new one) carries its id.  Returns the rows added; a second run on the same store adds none.
    """
    store = store or fresh_dir(spark, "store/recovered")
    due = posts_to_score(spark, data_dir, "post_id", "received_at", place_json().alias("geo_location"))
    documents = valid_results(read_table(spark, data_dir, "result_docs"))
    stored = documents.select("post_id").union(read_store(spark, store).select("post_id"))
    model = clf.load_model(saved_model_path(spark, data_dir))
    scored = clf.score(missing_posts(due, stored), model, ["post_id", "orig_text", "geo_location"])
    records = to_store_records(scored, geo=F.col("geo_location")).checkpoint()
    append_results(records, store)
    return records


def rescore_result_store_job(spark: SparkSession, data_dir: str, out: str | None = None,
                             quarantine: str | None = None) -> DataFrame:
    """Score every stored document again from its original text, after retraining.

    The new documents, all of them readable, go to ``out`` and those without a usable text
    to ``quarantine`` with the reason; both are new folders, by default in the shared one.
    """
    docs = read_table(spark, data_dir, "result_docs")
    quarantine_unscorable(docs).write.parquet(quarantine or fresh_dir(spark, "quarantine/rescored"))
    model = clf.load_model(saved_model_path(spark, data_dir))
    scored = clf.score(scorable_results(docs), model, ["doc_id", "inserted_at", "orig_text", "old_sentiment",
                                                       "post_id", "geo_location"])
    out = out or fresh_dir(spark, "tables/rescored")
    to_documents(scored).write.parquet(out)
    stored = F.from_json("body", "tweet string, sentiment string")
    return spark.read.parquet(out).select("doc_id", "inserted_at", "old_sentiment", stored.alias("doc")).select(
        "doc_id", "inserted_at", F.col("doc.tweet").alias("text"), "old_sentiment", "doc.sentiment")
