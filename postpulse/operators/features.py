"""TF-IDF features as DataFrame jobs.

The vocabulary is the ``k`` most frequent tokens of the training part, ranked
by count and then by term, so it never depends on partitioning.  Counting is
one explode and one grouped aggregate with map-side combining, so a very
common token costs one partial row per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.tokens import tokenize
from postpulse.session import shared_dir

VOCABULARY_SIZE = 262144
MIN_DOC_FREQ = 5


def with_tokens(df: DataFrame, text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """Add the model's tokens of ``text_col``."""
    return df.withColumn(tokens_col, tokenize(F.col(text_col)))


def term_statistics(corpus: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Per term: occurrences (``total_count``) and rows holding it (``doc_count``).

    Each row contributes its tokens once each to the total and its distinct
    tokens once each to the document count, in a single pass, so no row id
    and no per-row shuffle is needed.
    """
    tokens = F.col(tokens_col)
    # Two plain explodes, of both lists and then of their terms, are compiled; a lambda per token is not.
    lists = F.explode(F.array(
        F.struct(tokens.alias("terms"), F.lit(1).alias("occ"), F.lit(0).alias("doc")),
        F.struct(F.array_distinct(tokens).alias("terms"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))))
    return (corpus.select(lists.alias("l"))
                  .select(F.explode("l.terms").alias("term"), "l.occ", "l.doc")
                  .groupBy("term")
                  .agg(F.sum("occ").cast("bigint").alias("total_count"),
                       F.sum("doc").cast("bigint").alias("doc_count")))


def first_terms(terms: DataFrame, n: int) -> DataFrame:
    """The ``n`` alphabetically first rows of ``terms``, which must hold at least as many.

    A plain sort with a limit brings ``n`` rows from every task into one.  Here the terms
    are sorted into ranges, and only the range in which the cut falls is cut.
    """
    shared_dir(terms.sparkSession)  # names the checkpoint folder
    ranges = (terms.repartitionByRange("term").withColumn("_range", F.spark_partition_id())
                   .checkpoint())  # ranges are sampled, so a lost task must not draw new ones
    before = 0
    for part, size in sorted(ranges.groupBy("_range").count().collect()):
        if before + size >= n:
            break
        before += size
    cut = ranges.filter(F.col("_range") == part).orderBy("term").limit(n - before)
    return ranges.filter(F.col("_range") < part).unionByName(cut).drop("_range")


def top_terms(stats: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``k`` terms ranked first by ``total_count`` desc, then term asc.

    Rather than a global top-k, which would bring ``k`` rows from every task
    into one, this finds the count of the k-th term from the histogram of
    counts (one row per distinct count value), keeps every term above it and
    only the needed ties at it.  The final ranking runs over at most ``k`` rows.
    The statistics are held only while the cut is found; the (small) result
    is materialized and kept instead.
    """
    stats = stats.persist(StorageLevel.MEMORY_AND_DISK)
    hist = stats.groupBy("total_count").agg(F.count(F.lit(1)).alias("n_terms"))
    running = Window.orderBy(F.col("total_count").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cut = (hist.withColumn("cum", F.sum("n_terms").over(running))
               .filter(F.col("cum") >= k)
               .orderBy(F.col("total_count").desc())
               .select("total_count", "n_terms", "cum")
               .first())
    if cut is None:
        kept = stats
    else:
        threshold, n_at, cum = cut
        n_above = cum - n_at
        above = stats.filter(F.col("total_count") > threshold)
        ties = stats.filter(F.col("total_count") == threshold)
        kept = above.unionByName(first_terms(ties, int(k - n_above)))
    rank = Window.orderBy(F.col("total_count").desc(), F.col("term").asc())
    ranked = kept.select(
        "term",
        (F.row_number().over(rank) - 1).cast("int").alias("term_index"),
        "total_count", "doc_count",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    ranked.count()
    stats.unpersist()
    return ranked


def fit_vocabulary(train_corpus: DataFrame, k: int = VOCABULARY_SIZE,
                   tokens_col: str = "tokens") -> DataFrame:
    """term, term_index, total_count, doc_count of the ``k`` most frequent terms."""
    return top_terms(term_statistics(train_corpus, tokens_col), k)


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """The vocabulary's terms in index order (at most the vocabulary size)."""
    return [r.term for r in vocabulary.orderBy("term_index").select("term").collect()]


def count_vectorizer(terms: list[str], tokens_col: str = "tokens",
                     output_col: str = "cv") -> CountVectorizerModel:
    """Raw term counts over a fixed vocabulary; unknown tokens are ignored."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=tokens_col, outputCol=output_col)


def explode_vector(df: DataFrame, vector_col: str, keep: list[str],
                   index_col: str = "term_index", value_col: str = "value") -> DataFrame:
    """One row per stored entry of a sparse vector (explicit zeros included)."""
    raw = F.unwrap_udt(F.col(vector_col))
    entries = F.arrays_zip(raw.getField("indices").alias("i"), raw.getField("values").alias("v"))
    return (df.select(*keep, F.explode(entries).alias("e"))
              .select(*keep, F.col("e.i").alias(index_col), F.col("e.v").alias(value_col)))


def _count_indices(corpus: DataFrame, vocabulary: DataFrame, terms: list[str] | None,
                   keep: tuple[str, ...], tokens_col: str) -> DataFrame:
    terms = terms if terms is not None else vocabulary_list(vocabulary)
    vectors = count_vectorizer(terms, tokens_col, "cv").transform(corpus)
    return explode_vector(vectors, "cv", list(keep), value_col="tf")


def count_terms(corpus: DataFrame, vocabulary: DataFrame, terms: list[str] | None = None,
                keep: tuple[str, ...] = ("post_id", "target"), tokens_col: str = "tokens") -> DataFrame:
    """One row per corpus row and vocabulary term in it, with its count ``tf``.

    Counting happens per row inside the JVM; the index is then joined back to the
    term.  The vocabulary never exceeds its fixed size, so it is broadcast and
    common words are never shuffled.
    """
    counts = _count_indices(corpus, vocabulary, terms, keep, tokens_col)
    return (counts.join(F.broadcast(vocabulary.select("term_index", "term")), "term_index")
                  .select(*keep, "term", F.col("tf").cast("bigint").alias("tf")))


def idf_weights(vocabulary: DataFrame, n_docs: int | F.Column,
                min_doc_freq: int = MIN_DOC_FREQ, keep: tuple[str, ...] = ()) -> DataFrame:
    """ln((N + 1) / (df + 1)) per term, or 0 when df < ``min_doc_freq``; ``keep`` names
    further columns of the vocabulary to return."""
    n = n_docs if isinstance(n_docs, F.Column) else F.lit(n_docs)
    idf = F.when(F.col("doc_count") >= min_doc_freq,
                 F.log((n + 1).cast("double") / (F.col("doc_count") + 1).cast("double"))
                 ).otherwise(F.lit(0.0))
    return vocabulary.select("term", "doc_count", idf.alias("idf"), *keep)


def tf_idf(corpus: DataFrame, vocabulary: DataFrame, n_docs: int, terms: list[str] | None = None,
           keep: tuple[str, ...] = ("post_id", "target"), tokens_col: str = "tokens") -> DataFrame:
    """weight = tf * idf for each corpus row and vocabulary term in it; zero weights are kept.

    Term and weight come from one join on the term's index.
    """
    counts = _count_indices(corpus, vocabulary, terms, keep, tokens_col)
    weights = idf_weights(vocabulary, n_docs, keep=("term_index",))
    return (counts.join(F.broadcast(weights.select("term_index", "term", "idf")), "term_index")
                  .select(*keep, "term", (F.col("tf") * F.col("idf")).alias("weight")))


def approx_top_terms(corpus: DataFrame, k: int = 1000, max_items_tracked: int = 100000,
                     tokens_col: str = "tokens") -> DataFrame:
    """Estimated ``k`` most frequent terms and counts from one sketch pass.

    Each task keeps a frequent-items sketch of bounded size and the sketches
    are merged, so memory does not grow with the corpus.
    """
    top = corpus.select(F.explode(tokens_col).alias("term")).agg(
        F.expr(f"approx_top_k(term, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
               .select(F.col("t.item").alias("term"), F.col("t.count").cast("bigint").alias("approx_count")))
