"""Estimates with error bounds, using sketches whose size is independent of the vocabulary."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
)

from termlens.corpus import Corpus
from termlens.operators.counting import TermCounts, explode_document_terms
from termlens.operators.materialize import (
    materialize_lookup_table,
    materialize,
    materialize_with_size,
)
from termlens.operators.scoring import (
    DEFAULT_K,
    attach_label_totals,
    add_chi_square,
    score_terms,
    select_terms,
)
from termlens.operators.wordlists import flag_words

# A frequent-items sketch tracking m of n input items has a count error of at most this * n / m.
_SKETCH_ERROR = 3.5 * 0.75
_TRACKED_PER_LISTED = 3


def build_vocabulary_sketches(corpus: Corpus, log2_registers: int = 14) -> DataFrame:
    """Build a HyperLogLog `sketch` of the terms in each category and year.

    By default a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    return (
        corpus.by_year()
        .occurrences()
        .groupBy("category", "review_year")
        .agg(hll_sketch_agg("term", log2_registers).alias("sketch"))
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct term counts at each `grain`: category and year, category, year, total."""
    grain = expr(
        "array('category_year', 'category', 'year', 'total')[int(grouping_id())]"
    )
    return (
        sketches.cube("category", "review_year")
        .agg(
            grain.alias("grain"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("vocabulary"),
        )
        .select("grain", "category", "review_year", "vocabulary")
    )


def estimate_frequent_terms(
    corpus: Corpus, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find each category's heavy hitters and their `tf_estimate` using a frequent-items sketch.

    Every term with at least `share` of the category's occurrences is returned, and none with less
    than `share` - `error`. Estimates are accurate to within `error` / 2 of those occurrences.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    max_results = math.ceil(1 / (share - error))
    max_items_tracked = max(math.ceil(_SKETCH_ERROR / (error / 2)), max_results)
    heavy_hitters = (
        corpus.occurrences()
        .groupBy("category")
        .agg(
            expr(f"approx_top_k(term, {max_results}, {max_items_tracked})").alias(
                "hitters"
            ),
            count("*").alias("occurrences"),
        )
    )
    return (
        heavy_hitters.select(
            "category", "occurrences", inline("hitters").alias("term", "tf_estimate")
        )
        .where(expr("tf_estimate / occurrences") >= share - error / 2)
        .drop("occurrences")
    )


def estimate_score_quantiles(
    counts: TermCounts,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate score percentiles per label, with a relative rank error of at most 1/`accuracy`."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = (
        score_terms(counts)
        .groupBy(*counts.keys)
        .agg(
            count("*").alias("n_terms"),
            percentile_approx("chi2", fractions, accuracy).alias("scores"),
        )
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)), "scores"))
    return summary.select(
        *counts.keys, "n_terms", quantiles.alias("percentile", "score")
    ).select(*counts.keys, "percentile", "n_terms", "score")


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch stored as a table (`cell`, `n`) of at most `depth` * `width` rows.

    It never underestimates. The probability of overestimating by more than a fraction f of the
    total count is below (f * `width`)^-`depth`: by default, below 0.1% for f = 1/100,000.
    """

    depth: int = 3
    width: int = 2**20

    def _cells(self) -> Column:
        cell_exprs = [
            f"{row * self.width} + pmod(xxhash64({row}, term), {self.width})"
            for row in range(self.depth)
        ]
        return explode(array(*map(expr, cell_exprs))).alias("cell")

    def summarize(self, postings: DataFrame) -> DataFrame:
        """Build a sketch of row counts per `term`. Same-shape sketches merge by summing cells."""
        return postings.select(self._cells()).groupBy("cell").agg(count("*").alias("n"))

    def estimate(self, sketch: DataFrame, terms: DataFrame) -> DataFrame:
        """Return `n_estimate` for each distinct `term`, from a sketch of this depth and width."""
        return (
            terms.select("term")
            .distinct()
            .select("term", self._cells())
            .join(sketch, "cell", "left")
            .groupBy("term")
            .agg(expr("min(coalesce(n, 0))").alias("n_estimate"))
        )


def select_from_shortlist(
    corpus: Corpus, k: int = DEFAULT_K, quality: float = 0.95, per_category: int = 4000
) -> DataFrame:
    """Select each category's approximate top `k` terms, with exact scores, skipping the long tail.

    A frequent-items sketch shortlists each category's `per_category` most frequent terms, and a
    second pass filters out all others before aggregation and shuffle. The sketches also bound the
    count, and hence the score, of any dropped term. This is used to verify that the returned scores
    sum to at least `quality` of the exact top-k total. Categories that fail the check fall back to
    shortlisting all their terms.
    """
    max_items_tracked = _TRACKED_PER_LISTED * per_category
    # The sketch omits only terms that are rarer than those it returns, or whose count is within
    # twice its error bound. If it returns a term with a count of 1, it is exact.
    max_omitted_count_expr = (
        f"floor(2D * {_SKETCH_ERROR} * n_postings / {max_items_tracked})"
    )
    heavy_hitters = materialize(
        corpus.postings()
        .groupBy("category")
        .agg(
            expr(f"approx_top_k(term, {per_category}, {max_items_tracked})").alias(
                "hitters"
            ),
            count("*").alias("n_postings"),
        )
        .withColumn("rarest", array_min("hitters.count"))
        .selectExpr(
            "category",
            "hitters.item AS terms",
            f"""CASE WHEN size(hitters) = {per_category} THEN rarest WHEN rarest = 1 THEN 0
                ELSE least(rarest, {max_omitted_count_expr}) END AS ceiling""",
        )
    )
    shortlist = heavy_hitters.select(explode("terms").alias("term"))
    counts = _count_shortlisted_terms(corpus, shortlist)
    selected = materialize(select_terms(counts, k))
    unverified = materialize_with_size(
        _find_unverified_categories(
            selected, counts, heavy_hitters.drop("terms"), k, quality
        )
    )
    if not unverified.n_rows:
        return selected
    unverified_corpus = replace(
        corpus, docs=corpus.docs.join(unverified.lookup, "category", "left_semi")
    )
    return select_terms(
        _count_shortlisted_terms(
            corpus, shortlist.union(unverified_corpus.postings().select("term"))
        ),
        k,
    )


def _count_shortlisted_terms(corpus: Corpus, terms: DataFrame) -> TermCounts:
    """Count only the given terms, keeping document totals for the whole corpus."""
    flagged_terms = flag_words(
        explode_document_terms(corpus.tokenized()),
        materialize_lookup_table(terms.distinct()),
        "is_listed",
    )
    grouped = flagged_terms.where("is_listed OR term IS NULL").groupBy(
        "category", "term"
    )
    return TermCounts.of_tally(grouped.agg(count("*").alias("n")))


def _find_unverified_categories(
    selected: DataFrame,
    counts: TermCounts,
    count_bounds: DataFrame,
    k: int,
    quality: float,
) -> DataFrame:
    """Return the categories that could miss `quality` if dropped terms scored their upper bound."""
    total_count_bound = count_bounds.agg(F.sum("ceiling")).scalar()
    # A dropped term scores highest if it occurs either only in this category, or once in this
    # category and as often as possible in the others.
    extreme_cases = (
        attach_label_totals(count_bounds.where("ceiling > 0"), counts)
        .withColumn("own", least("ceiling", "n_cat"))
        .withColumn(
            "others", least(total_count_bound - col("ceiling"), expr("n_docs - n_cat"))
        )
        .selectExpr("*", "stack(2, own, own, 1L, 1 + others) AS (a, n_term)")
    )
    score_bounds = (
        add_chi_square(extreme_cases)
        .groupBy("category")
        .agg(F.max("chi2").alias("bound"))
    )
    max_total_score = expr(f"sum(greatest(chi2 - bound, 0)) + {k} * bound")
    return (
        score_bounds.join(selected, "category", "left")
        .groupBy("category", "bound")
        .agg(
            ((count("term") < k) | (F.sum("chi2") < quality * max_total_score)).alias(
                "is_short"
            )
        )
        .where("is_short")
        .select("category")
    )
