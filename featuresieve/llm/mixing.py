"""Temperature sampling: weight each source in proportion to a power of its token share.

An exponent of 1 keeps the original proportions, and 0 gives uniform weights. Each source's documents
are hash-partitioned into blocks. Every epoch reads the blocks in a new random order until the source
reaches its token quota. The schedule is computed from token counts alone, so the texts are only
reread to produce the output.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuresieve.llm.batches import make_text_udf
from featuresieve.llm.columns import column, pack, text_or_empty, unpack
from featuresieve.llm.words import count_words
from featuresieve.operators.lookup import Lookup
from featuresieve.operators.ranking import SLICES_PER_PARTITION, with_running_totals
from featuresieve.sources.workspace import checkpoint, get_shuffle_partitions, stage

BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``entropy_gain`` sets the target entropy of the weights, from 0 (original proportions) to 1
    (uniform weights). The per-source ``max_epochs`` limit takes precedence over this target.
    ``token_budget`` defaults to the corpus size.
    """

    entropy_gain: float = 0.9
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_tokens: int = 32_768
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.entropy_gain <= 1:
            raise ValueError(
                f"entropy_gain must be from 0 to 1, not {self.entropy_gain}"
            )


def word_count(docs: DataFrame, text_column: str = "text") -> Column:
    """Count the words in each text, as a token count estimate that needs no tokenizer."""
    return make_text_udf(docs.sparkSession, count_words, "long")(
        text_or_empty(text_column)
    )


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Resample documents by source, returning one row per occurrence with three added columns.

    ``source_weight`` is the source's target share, ``epoch`` is zero-based, and ``mix_position``
    ranges from 0 to 1 within each source, so sorting by it interleaves sources block by block.
    Texts are never truncated, so each source meets its quota to within half a document.

    A null source is treated as a separate source. A null or negative ``token_count`` is treated as
    0; such documents are sampled with their block, but a source with no tokens gets no weight and
    no rows. Rows with the same id, including null, are sampled together. Empty input returns no
    rows, and added columns overwrite input columns of the same name. Sampling is deterministic for
    the same rows and seed.
    """
    keys = {
        "source": F.xxhash64(column(source_column).isNull(), column(source_column)),
        "draw": F.xxhash64(F.lit(settings.seed), column(id_column)),
    }
    doc_sizes = stage(
        pack(docs, **keys, tokens=F.greatest(token_count.cast("long"), F.lit(0))).drop(
            "row"
        )
    )
    source_quotas = _compute_source_quotas(doc_sizes, settings)

    def assign_blocks(df: DataFrame) -> DataFrame:
        return source_quotas.attach_to(df, ["source"]).withColumn(
            "block", F.pmod("draw", "n_blocks")
        )

    schedule = _schedule_blocks(assign_blocks(doc_sizes).filter("quota > 0"), settings)
    scheduled = schedule.attach_to(
        assign_blocks(pack(docs, **keys)), ["source", "block"]
    )
    sampled = scheduled.selectExpr(
        "row", "weight", "inline(filter(visits, v -> draw <= v.last_draw))"
    )
    return unpack(
        sampled,
        {
            "source_weight": sampled.weight,
            "epoch": sampled.epoch,
            "mix_position": sampled.position,
        },
    )


def solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: int, settings: MixSettings
) -> float:
    """Solve for the sampling exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens each.

    Both the entropy and the smallest source's epoch count decrease as the exponent increases.
    """

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -counts @ (weights(exponent) * np.log(weights(exponent)))

    def max_source_epochs(exponent: float) -> float:
        return (budget * weights(exponent) / sizes).max()

    if budget > settings.max_epochs * (counts @ sizes):
        raise ValueError(
            f"{budget} tokens are over {settings.max_epochs} epochs of the corpus"
        )
    target_entropy = entropy(1) + settings.entropy_gain * (entropy(0) - entropy(1))
    return max(
        _bisect(entropy, target_entropy),
        _bisect(max_source_epochs, settings.max_epochs),
    )


def _bisect(decreasing_fn: Callable[[float], float], limit: float) -> float:
    """Find the smallest exponent in [0, 1] at which ``decreasing_fn`` is at most ``limit``."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if decreasing_fn(middle) <= limit else (middle, high)
    return high


def _compute_source_quotas(doc_sizes: DataFrame, settings: MixSettings) -> Lookup:
    totals = doc_sizes.groupBy("source").agg(F.sum("tokens").alias("total"))
    totals = checkpoint(totals.filter("total > 0"))
    # Safe to collect: T tokens give fewer than sqrt(2 T) distinct totals for any number of sources.
    histogram = totals.groupBy("total").count().toArrow().sort_by("total")
    sizes, counts = (values.to_numpy().astype(float) for values in histogram.columns)
    budget = (
        int(counts @ sizes) if settings.token_budget is None else settings.token_budget
    )
    exponent = solve_exponent(sizes, counts, budget, settings) if len(sizes) else 1.0
    weight = F.try_divide(
        F.pow("total", exponent), F.lit(float(counts @ sizes**exponent))
    )
    return Lookup.of(
        totals.select(
            "*",
            weight.alias("weight"),
            F.round(weight * budget).cast("long").alias("quota"),
            F.ceil(F.col("total") / settings.block_tokens).alias("n_blocks"),
        )
    )


def _schedule_blocks(doc_sizes: DataFrame, settings: MixSettings) -> Lookup:
    """Build each block's ``visits``: the epoch, position and inclusive hash cutoff of every read."""
    blocks = doc_sizes.groupBy("source", "total", "quota", "block").agg(
        F.sum("tokens").alias("tokens")
    )
    schedule = blocks.selectExpr(
        "*", "explode(sequence(0, int((quota - 1) DIV total))) AS epoch"
    )
    schedule = schedule.withColumn(
        "turn", F.xxhash64(F.lit(settings.seed), "source", "epoch", "block")
    )
    n_bits = (
        SLICES_PER_PARTITION * get_shuffle_partitions(doc_sizes.sparkSession)
    ).bit_length()
    schedule = with_running_totals(
        schedule,
        ["source", "epoch"],
        f"turn >> {64 - n_bits}",
        ["turn", "block"],
        ["tokens"],
    )
    schedule = checkpoint(
        schedule.withColumn(
            "room", F.expr("quota - epoch * total - running_tokens + tokens")
        )
        .filter("room > 0 OR room = tokens")
        .withColumn("position", F.expr("(quota - room) / quota"))
    )

    cutoffs = _find_last_block_cutoffs(
        doc_sizes, schedule.filter("room < tokens").select("source", "block", "room")
    )
    max_hash = F.expr(f"IF(room < tokens, cut_draw, {2**63 - 1}) AS last_draw")
    return Lookup.of(
        schedule.join(cutoffs, ["source", "block"], "left")
        .groupBy("source", "block")
        .agg(F.collect_list(F.struct("epoch", "position", max_hash)).alias("visits"))
    )


def _find_last_block_cutoffs(doc_sizes: DataFrame, last_blocks: DataFrame) -> DataFrame:
    """Find each final block's cutoff: the hash of the last document at least half within quota."""
    block_docs = (
        Lookup.of(last_blocks)
        .attach_to(doc_sizes, ["source", "block"])
        .filter("room IS NOT NULL")
    )
    tokens_by_hash = block_docs.groupBy("source", "block", "room", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    running_total = F.sum("tokens").over(
        Window.partitionBy("source", "block").orderBy("draw")
    )
    within_quota = tokens_by_hash.withColumn("so_far", running_total).filter(
        "2 * so_far - tokens <= 2 * room"
    )
    return within_quota.groupBy("source", "block").agg(F.max("draw").alias("cut_draw"))
