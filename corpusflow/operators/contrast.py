"""What sets groups of documents apart: frequent, typical and telling terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.functions.stopwords import ENGLISH_STOP_WORDS
from corpusflow.operators import weighting as W
from corpusflow.session import cut_lineage

MEAN_DECIMALS = 9
RANK_DECIMALS = 6
# Two similarities closer than this favour neither group.
SAME_SIMILARITY = 1e-9


def describe_groups(members: DataFrame, cells: DataFrame, keys: list[str], k: int = 10) -> DataFrame:
    """``keys, rank, term, mean_weight, n_docs``: the ``k`` terms of highest mean weight.

    ``members`` has one row per group and ``doc_id``; ``cells`` holds ``(doc_id, term,
    weight)``. The mean is over all documents of a group, a missing cell counting as 0.
    """
    sizes = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_docs"))
    sums = members.join(cells, "doc_id").groupBy(*keys, "term").agg(F.sum("weight").alias("total"))
    means = sums.join(sizes, keys).withColumn("mean_weight", F.col("total") / F.col("n_docs"))
    order = Window.partitionBy(*keys).orderBy(
        F.desc(F.round("mean_weight", MEAN_DECIMALS)), F.asc("term")
    )
    return (
        means.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(*keys, "rank", "term", "mean_weight", "n_docs")
    )


def log_likelihood(a: Column, b: Column, all_a: Column, all_b: Column) -> Column:
    """Dunning's statistic for ``a`` of ``all_a`` words against ``b`` of ``all_b``."""
    share = (a + b) / (all_a + all_b)

    def part(count: Column, total: Column) -> Column:
        return F.when(count > 0, count * F.ln(count / (share * total))).otherwise(0.0)

    return 2 * (part(a, all_a) + part(b, all_b))


def _share_product(count: Column, total: Column) -> Column:
    """Cross products of counts and totals compare shares exactly."""
    return count.cast("decimal(18,0)") * total.cast("decimal(18,0)")


def rising_terms(docs: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """``(group, year, rank, term, count_year, count_before, log_likelihood)``: the ``k``
    terms of each group and year that gained most against the year before.

    ``docs`` has ``group_col``, ``year`` and ``text``. Years without words, or after one
    without, give no rows. Each count is offered to its own year and to the next one, so
    comparing years takes one aggregate and no join of large tables.
    """
    kept = T.remove_stopwords(T.tokenize(F.col("text")), ENGLISH_STOP_WORDS)
    words = docs.select(group_col, "year", F.explode(kept).alias("term"))
    counts = cut_lineage(words.groupBy(group_col, "year", "term").agg(F.count(F.lit(1)).alias("n")))

    def beside_year_before(rows: DataFrame, *keys: str) -> DataFrame:
        none = F.lit(0).cast("long")
        roles = F.array(
            F.struct(F.col("year"), F.col("n").alias("now"), none.alias("before")),
            F.struct((F.col("year") + 1).alias("year"), none.alias("now"), F.col("n").alias("before")),
        )
        offered = rows.select(group_col, *keys, F.inline(roles))
        return offered.groupBy(group_col, "year", *keys).agg(
            F.sum("now").alias("now"), F.sum("before").alias("before")
        )

    # One row per group and year.
    totals = (
        beside_year_before(counts.groupBy(group_col, "year").agg(F.sum("n").alias("n")))
        .filter("now > 0 AND before > 0")
        .withColumnsRenamed({"now": "all_now", "before": "all_before"})
    )
    now, before, all_now, all_before = (F.col(c) for c in ("now", "before", "all_now", "all_before"))
    order = Window.partitionBy(group_col, "year").orderBy(
        F.desc(F.round("log_likelihood", RANK_DECIMALS)), F.asc("term")
    )
    return (
        beside_year_before(counts, "term")
        .join(F.broadcast(totals), [group_col, "year"])
        .filter(_share_product(now, all_before) > _share_product(before, all_now))
        .withColumn("log_likelihood", log_likelihood(now, before, all_now, all_before))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(
            group_col, "year", "rank", "term", now.alias("count_year"), before.alias("count_before"),
            "log_likelihood",
        )
    )


def contrast_terms(docs: DataFrame, first: str, second: str, label_col: str = "label") -> DataFrame:
    """``(term, count_first, count_second, log_likelihood, favours)`` of every term.

    ``docs`` holds a text and one of two labels. ``favours`` is the label whose words
    are the term more often, null if the shares are equal.
    """
    kept = T.remove_stopwords(T.tokenize(F.col("text")), ENGLISH_STOP_WORDS)
    words = docs.select(label_col, F.explode(kept).alias("term"))
    counts = words.groupBy("term").agg(
        F.count_if(F.col(label_col) == first).alias("a"),
        F.count_if(F.col(label_col) == second).alias("b"),
    )
    totals = counts.agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    a, b, all_a, all_b = (F.col(c) for c in ("a", "b", "all_a", "all_b"))

    def times(count: Column, total: Column) -> Column:
        # A group without words has none of the term.
        return _share_product(count, F.greatest(total, F.lit(1)))

    left, right = times(a, all_b), times(b, all_a)
    return counts.crossJoin(F.broadcast(totals)).select(
        "term",
        a.alias("count_first"),
        b.alias("count_second"),
        log_likelihood(a, b, all_a, all_b).alias("log_likelihood"),
        F.when(left > right, first).when(left < right, second).alias("favours"),
    )


def nearest_label(
    labelled: DataFrame, others: DataFrame, labels: tuple[str, str], min_df=5, max_df=0.95,
    max_features: int = 20_000,
) -> DataFrame:
    """``(doc_id, label, similarity_first, similarity_second)`` of every row of ``others``.

    Both tables hold ``doc_id`` and ``text``, ``labelled`` also ``label``. Vocabulary and
    IDF come from ``labelled`` alone, so no other document influences the answer for
    another. A document takes the label whose mean TF-IDF vector is most similar to its
    own by cosine; one as close to both, or without a known word, takes none.
    """

    def counts(docs: DataFrame) -> DataFrame:
        return W.term_count_rows(W.remove_stopwords(W.tokenize(docs)))

    known = counts(labelled).checkpoint()
    n_docs = known.count()
    vocab = W.build_vocabulary(known, n_docs, min_df, max_df, max_features)
    fitted = W.tfidf_weights(W.term_counts(known), vocab).join(
        labelled.select("doc_id", "label"), "doc_id"
    )
    # One row per term of the capped vocabulary; the length of a mean does not matter.
    centres = fitted.groupBy("term_id").agg(
        *[F.sum(F.when(F.col("label") == name, F.col("weight")).otherwise(0.0)).alias(f"_{i}")
          for i, name in enumerate(labels)]
    ).checkpoint()
    norms = centres.agg(*[F.sqrt(F.sum(F.col(f"_{i}") ** 2)).alias(f"norm_{i}") for i in (0, 1)])
    sums = (
        W.tfidf_weights(W.term_counts(counts(others)), vocab)
        .join(F.broadcast(centres), "term_id")
        .groupBy("doc_id")
        .agg(*[F.sum(F.col("weight") * F.col(f"_{i}")).alias(f"sum_{i}") for i in (0, 1)])
        .crossJoin(F.broadcast(norms))
    )
    similarity = [F.coalesce(F.try_divide(f"sum_{i}", f"norm_{i}"), F.lit(0.0)) for i in (0, 1)]
    one, two = F.col("similarity_first"), F.col("similarity_second")
    return (
        others.select("doc_id")
        .join(sums, "doc_id", "left")
        .select("doc_id", similarity[0].alias("similarity_first"), similarity[1].alias("similarity_second"))
        .withColumn(
            "label",
            F.when(F.abs(one - two) < SAME_SIMILARITY, None)
            .when(one > two, labels[0])
            .otherwise(labels[1]),
        )
    )
