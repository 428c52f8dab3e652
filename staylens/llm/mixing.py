"""Mix sources to target weights with Pareto order sampling, using only native Spark expressions.

A source's target word count is filled first with full copies of all its documents, and the remainder is sampled. Each
document has an inclusion probability p that grows with its size, and a uniform draw u. Documents are ranked by the
odds of u divided by the odds of p (Rosén 1997) and selected in that order. The sample is cut off where its word count
is closest to the remainder, so a source misses its target by at most half a document.

To avoid a full sort, the n documents of a source are aggregated into sqrt(n) bins, and only the bin containing the
cutoff is ranked. Document text is never shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from staylens.operators.joins import size_aware_join
from staylens.storage import stage

_WORD = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 52


def allocate_mix(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    size_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``inclusion`` and ``copies`` for each row.

    ``weight`` is evaluated on a table with one row per ``source`` and its ``source_size``. ``budget`` times the total
    word count is allocated across sources by weight. Each source is capped at ``max_epochs`` times its size, and the
    excess is redistributed. Inclusion probabilities are proportional to ``size ** size_bias``, capped at 1.

    A null source forms its own group. A null or negative weight counts as zero. Texts that are null or have no words
    get size 0 and no copies. Draws are hashes of the id, the text and ``seed``, so results are deterministic and
    duplicate rows get the same number of copies.
    """
    doc_sizes = stage(_with_sizes(documents, seed))
    with_copies = _build_allocator(doc_sizes, weight, budget, max_epochs, size_bias)
    return with_copies(doc_sizes).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "inclusion",
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    size_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Apply the allocation described in ``allocate_mix``, returning one row per document copy.

    The ``epoch`` column numbers a document's copies from 1 and overwrites any existing column of that name.
    """
    with_copies = _build_allocator(
        stage(_with_sizes(documents, seed)), weight, budget, max_epochs, size_bias
    )
    allocated = with_copies(_with_sizes(documents, seed, struct("*").alias("document")))
    exploded = allocated.select("document", posexplode(array_repeat(lit(0), "copies")))
    document = col("document").withField("epoch", col("pos") + 1)
    return exploded.select(document.alias("document")).select("document.*")


def _with_sizes(documents: DataFrame, seed: int, *extra_cols: Column) -> DataFrame:
    """Compute word counts and uniform draws. ``origin`` wraps the source in a struct to form a null-safe join key."""
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    return documents.select(
        "doc_id",
        struct("source").alias("origin"),
        regexp_count(coalesce("text", lit("")), lit(_WORD))
        .cast("bigint")
        .alias("size"),
        ((hash_bits + 0.5) / float(1 << _DRAW_BITS)).alias("draw"),
        *extra_cols,
    )


def _build_allocator(
    doc_sizes: DataFrame,
    weight: Column,
    budget: float,
    max_epochs: float,
    size_bias: float,
) -> Callable[[DataFrame], DataFrame]:
    """Compute the per-source sampling plan and return a function that adds ``copies`` to ``_with_sizes`` output."""
    size_weight = F.pow("size", size_bias)
    targets = stage(_compute_source_targets(doc_sizes, weight, budget, max_epochs))
    sources = stage(
        targets.join(
            _compute_inclusion_scales(doc_sizes, targets, size_weight), "origin", "left"
        )
    )
    plan = stage(
        sources.join(
            _compute_sample_cutoffs(
                _with_pareto_ranking(doc_sizes, sources, size_weight)
            ),
            "origin",
            "left",
        )
    )
    is_sampled = "bin < last_bin OR (bin = last_bin AND odds_ratio <= last_ratio)"
    copies = expr(f"if(size > 0, whole_copies + if({is_sampled}, 1, 0), 0)")
    return lambda df: _with_pareto_ranking(df, plan, size_weight).withColumn(
        "copies", copies
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), ceil(sqrt(count("*"))).alias("bins")
    )
    weighted_sources = sources.withColumn("source", col("origin.source")).withColumns(
        {
            "weight": greatest(weight.cast("double"), lit(0.0)),
            "cap": col("source_size") * float(max_epochs),
            "amount": F.sum("source_size").over(Window.partitionBy()) * float(budget),
        }
    )
    return (
        _with_scale_factor(weighted_sources, by=[])
        .selectExpr(
            "origin",
            "source_size",
            "bins",
            "least(cap, weight * coalesce(level, 0)) AS target",
        )
        .selectExpr(
            "*",
            "int(coalesce(floor(try_divide(target, source_size)), 0)) AS whole_copies",
        )
        .selectExpr("*", "target - whole_copies * source_size AS remainder")
    )


def _compute_inclusion_scales(
    doc_sizes: DataFrame, targets: DataFrame, size_weight: Column
) -> DataFrame:
    """Find each source's ``level`` so sampling at ``least(1, level * size_weight)`` yields the remainder on average."""
    words_by_size = (
        doc_sizes.filter("size > 0")
        .groupBy("origin", "size")
        .agg(F.sum("size").alias("cap"))
    )
    with_targets = size_aware_join(
        words_by_size, targets.selectExpr("origin", "remainder AS amount"), ["origin"]
    )
    scaled = _with_scale_factor(
        with_targets.withColumn("weight", col("cap") * size_weight), by=["origin"]
    )
    return scaled.select("origin", "level").distinct()


def _with_scale_factor(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the scale factor ``level`` at which ``least(cap, weight * level)`` sums to ``amount`` in each group.

    This is water-filling: rows reach their caps in order of ``cap / weight``. Assuming that only the first k rows are
    capped gives a lower bound on the level that is exact for the correct k, so the level is the maximum over all k.
    """
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "cap", "weight"
    )
    preceding_frame = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_amount = col("amount") - coalesce(
        F.sum("cap").over(preceding_frame), lit(0)
    )
    remaining_weight = F.sum("weight").over(full_frame) - coalesce(
        F.sum("weight").over(preceding_frame), lit(0)
    )
    candidate_levels = df.withColumn(
        "level", try_divide(remaining_amount, remaining_weight)
    )
    return candidate_levels.withColumn("level", F.max("level").over(group_window))


def _with_pareto_ranking(
    doc_sizes: DataFrame, sources: DataFrame, size_weight: Column
) -> DataFrame:
    """Add the Pareto ranking value ``odds_ratio`` and its ``bin``; both are null if the inclusion probability is 0."""
    return (
        size_aware_join(doc_sizes, sources, ["origin"])
        .withColumn(
            "inclusion",
            least(lit(1.0), expr("if(size > 0 AND level > 0, level, 0)") * size_weight),
        )
        .withColumn(
            "odds_ratio",
            expr("try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)"),
        )
        .withColumn("bin", expr("floor(bins - bins / (1 + odds_ratio))"))
    )


def _compute_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return each source's cutoff bin, ``last_bin``, and the highest odds ratio sampled from it, ``last_ratio``, if any."""

    def compute_running_totals(
        df: DataFrame, order_col: str, *group_cols: str
    ) -> DataFrame:
        word_counts = df.groupBy("origin", *group_cols, order_col).agg(
            F.sum("size").alias("words")
        )
        return word_counts.withColumn(
            "so_far",
            F.sum("words").over(Window.partitionBy("origin").orderBy(order_col)),
        )

    cutoff_bins = stage(
        compute_running_totals(ranked.filter("bin IS NOT NULL"), "bin", "remainder")
        .filter("so_far - words < remainder AND remainder <= so_far")
        .selectExpr("origin", "bin", "remainder - (so_far - words) AS missing")
    )
    cutoff_docs = size_aware_join(
        ranked.select("origin", "bin", "odds_ratio", "size"),
        cutoff_bins,
        ["origin", "bin"],
    )
    return (
        compute_running_totals(cutoff_docs, "odds_ratio", "bin", "missing")
        .groupBy("origin", col("bin").alias("last_bin"))
        .agg(
            expr(
                "max(if(so_far - words / 2 <= missing, odds_ratio, NULL)) AS last_ratio"
            )
        )
    )
