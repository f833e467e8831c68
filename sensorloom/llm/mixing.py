"""Temperature sampling: weight sources by a power of their token shares and sample a token budget by those weights."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from sensorloom.llm.columns import whole_text
from sensorloom.operators.skew import skew_safe_join, broadcast_if_small
from sensorloom.scratch import materialize

_BISECTION_STEPS = 50
_EPSILON = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Constraints on a data mix. Exponent 1 keeps the original source proportions, and 0 weights sources equally.

    ``target_entropy`` is the entropy of the weights as a fraction of the maximum possible entropy; the exponent is
    lowered from 1 just enough to reach it. ``max_epochs`` caps how often a source is repeated and takes precedence
    over the entropy target. If it is the only constraint, the result is the most uniform mix within that cap.
    ``budget_share`` is the size of the mix as a multiple of the total token count.
    """

    target_entropy: float | None = None
    max_epochs: float | None = None
    budget_share: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if self.target_entropy is None and self.max_epochs is None:
            raise ValueError("Give a target entropy, a repetition limit or both.")
        if self.target_entropy is not None and not 0 <= self.target_entropy <= 1:
            raise ValueError("The target entropy is a share, from 0 to 1.")
        if self.budget_share <= 0 or (
            self.max_epochs is not None and self.max_epochs < self.budget_share
        ):
            raise ValueError(
                "The budget must be positive, and within reach of the repetition limit."
            )


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, a cheap size estimate before tokenization."""
    return regexp_count(whole_text(text), lit(r"\S+"))


def mix(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Return each row of ``docs`` once per time ``schedule`` samples it, adding ``epoch`` and ``position``."""
    samples = schedule(docs, config, key, source, tokens).select(
        "doc_id", "source", "epoch", "position"
    )
    keyed_docs = docs.select(
        col(key).alias("doc_id"), col(source).alias("source"), struct("*").alias("row")
    )
    doc_cols = [
        col("row")[name].alias(name) for name in docs.drop("epoch", "position").columns
    ]
    return skew_safe_join(keyed_docs, samples, ["doc_id", "source"], "inner").select(
        *doc_cols, "epoch", "position"
    )


def schedule(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sample: ``doc_id, source, n_tokens, epoch, block, position, weight, exponent``.

    The n documents of a source are hashed into sqrt(n) blocks. Each epoch uses a new permutation of the blocks, and
    of the documents within each block, until the source's budget is exhausted, so no task sorts more than about
    sqrt(n) rows. A document is sampled if its token midpoint falls within the budget, so the budget is met to within
    half a document. ``position`` is that midpoint as a fraction of the budget; when the mix is sorted by it, every
    contiguous range follows the target weights.

    ``tokens`` defaults to the word count of ``text``. Documents without tokens are never sampled. A null source is
    treated as a regular source. Rows with the same key and source, including nulls, are sampled as one document.
    """
    n_tokens = greatest(
        (word_count("text") if tokens is None else tokens).cast("long"), lit(0)
    )
    doc_sizes = docs.select(
        col(key).alias("doc_id"),
        col(source).alias("source"),
        n_tokens.alias("n_tokens"),
    )
    doc_sizes = materialize(
        doc_sizes.groupBy("doc_id", "source").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    doc_sizes = doc_sizes.filter(col("n_tokens") > 0)
    sources = broadcast_if_small(source_weights(doc_sizes, config))

    seed = lit(config.seed)
    candidates = skew_safe_join(doc_sizes, sources, ["source"], "inner").withColumns(
        {
            "block": pmod(xxhash64(seed, "doc_id"), ceil(sqrt("source_docs"))),
            "epoch": explode(
                sequence(
                    lit(0), floor(col("budget") / col("source_tokens")).cast("int")
                )
            ),
        }
    )
    block_keys = ["source", "epoch", "block"]
    blocks = candidates.groupBy(*block_keys).agg(F.sum("n_tokens").alias("n_tokens"))
    block_starts = blocks.select(
        *block_keys,
        _token_offset(["source", "epoch"], "block", seed).alias("block_start")
    )
    with_offsets = skew_safe_join(
        candidates.withColumn("offset", _token_offset(block_keys, "doc_id", seed)),
        block_starts,
        block_keys,
        "inner",
    )
    start = col("epoch") * col("source_tokens") + col("block_start") + col("offset")
    midpoint = start + col("n_tokens") / 2
    position = (midpoint / col("budget")).alias("position")
    samples = with_offsets.filter(midpoint < col("budget"))
    return samples.select(
        "doc_id", "source", "n_tokens", "epoch", "block", position, "weight", "exponent"
    )


def source_weights(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``source_docs, source_tokens, exponent, weight, budget`` for each ``source``.

    ``doc_sizes`` must have one row per document with a positive ``n_tokens``. The bisection needs only a histogram of
    per-source token totals. T tokens yield at most sqrt(2T) distinct totals, regardless of the number of sources.
    """
    sources = doc_sizes.groupBy("source").agg(
        count("*").alias("source_docs"), F.sum("n_tokens").alias("source_tokens")
    )
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    totals, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = _solve_exponent(totals, counts, config) if len(totals) > 1 else 1.0
    weight = try_divide(
        F.pow("source_tokens", exponent), lit(float(counts @ totals**exponent))
    )
    budget = F.round(weight * (config.budget_share * float(counts @ totals))).cast(
        "long"
    )
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )


def _solve_exponent(totals: np.ndarray, counts: np.ndarray, config: MixConfig) -> float:
    """Find the exponent by bisection. Both the entropy and the smallest source's epoch count fall as it rises."""

    def compute_weights(exponent: float) -> np.ndarray:
        return totals**exponent / (counts @ totals**exponent)

    def meets_entropy_target(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -counts @ (weights * np.log(weights)) >= config.target_entropy * np.log(
            counts.sum()
        )

    def within_epoch_limit(exponent: float) -> bool:
        epochs = (
            compute_weights(exponent) * config.budget_share * (counts @ totals) / totals
        )
        return epochs.max() <= config.max_epochs + _EPSILON

    entropy_exponent = (
        0.0
        if config.target_entropy is None
        else _bisect(meets_entropy_target, sure=0.0, wanted=1.0)
    )
    epoch_exponent = (
        0.0
        if config.max_epochs is None
        else _bisect(within_epoch_limit, sure=1.0, wanted=0.0)
    )
    return max(entropy_exponent, epoch_exponent)


def _bisect(predicate: Callable[[float], bool], sure: float, wanted: float) -> float:
    """Return the value closest to ``wanted`` that satisfies a monotonic ``predicate`` known to be true at ``sure``."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (sure + wanted) / 2
        sure, wanted = (midpoint, wanted) if predicate(midpoint) else (sure, midpoint)
    return sure


def _token_offset(partition_cols: list[str], id_col: str, seed: Column) -> Column:
    """Return the number of tokens preceding each row in a seeded permutation of its window partition."""
    window = Window.partitionBy(*partition_cols).orderBy(
        xxhash64(seed, *partition_cols, id_col), id_col
    )
    return F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("n_tokens")
