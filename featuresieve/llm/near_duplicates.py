"""Cluster near-duplicate documents using min-max hashing and locality-sensitive hashing (LSH).

1. Sketch every text in one pass. Documents with identical shingle sets are linked to the one with
   the smallest id, and only that document is processed further.
2. Documents that match on a signature band share an LSH bucket. Overlapping buckets are assigned
   to one *home* partition, so a text is shuffled once rather than once per band. A bitmap of the
   candidate documents filters out the other texts before the shuffle.
3. A task compares the full shingle sets in a home partition and emits one edge per document, never
   all pairs. A partition too large for one task is split into chunks. The representatives of the
   chunks' clusters are compared next, then the remaining candidates are compared in tiles (pairs
   of chunks). No bucket is capped or skipped.
4. The final clusters are the connected components of the resulting graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuresieve.llm.batches import slice_by_bytes, make_text_udf
from featuresieve.llm.columns import column, pack, text_or_empty, unpack
from featuresieve.llm.components import connected_components
from featuresieve.llm.shingles import (
    cluster_by_jaccard,
    shingle_lists,
    shingle_sets,
    sketch_texts,
)
from featuresieve.operators.bitmap import flag_members
from featuresieve.operators.lookup import Lookup
from featuresieve.sources.workspace import checkpoint, stage

# Minimum document weight in shingles, which bounds the number of documents per chunk.
MIN_WEIGHT = 256
# Number of lowest-id documents in an oversized partition that are replicated to all its chunks.
N_ANCHORS = 16

_WEIGHT_SQL = f"greatest(n_shingles, {MIN_WEIGHT})"
_MEMBER_COLUMNS = ["home", "doc_id", "text_hash"]
_LABEL_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Each permutation yields two values, so there are ``2 * n_permutations / band_rows`` bands. With
    the defaults, the false negative rate is three in a million for pairs exactly at the threshold,
    and far lower for more similar pairs. Reduce ``band_rows`` when lowering the threshold.
    ``chunk_shingles`` bounds memory use per task.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_permutations: int = 80
    band_rows: int = 5
    chunk_shingles: int = 1 << 19
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )
        if self.n_permutations % self.band_rows:
            raise ValueError("n_permutations must be a multiple of band_rows")


def group_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the cluster's smallest id) and kept for each row.

    Two texts are linked if their full shingle sets have a Jaccard similarity of at least
    ``min_percent``. Null or empty texts have no shingles and are never linked. Rows with a null id
    are never linked either; they are kept with a null component. Rows with the same id are treated
    as one document with the edges of all its texts. Other columns are ignored, and empty input
    returns no rows.
    """
    sketches, roots = _compute_sketches_and_components(
        docs, settings, id_column, text_column
    )
    with_root = roots.attach_to(
        sketches.selectExpr("doc_id AS node", "n_shingles"), ["node"]
    )
    return with_root.selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(root, node) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, with their columns unchanged.

    Rows with the same id are deduplicated, keeping one whose text sorts first.
    """
    sketches, roots = _compute_sketches_and_components(
        docs, settings, id_column, text_column
    )
    row_counts = sketches.groupBy(F.col("doc_id").alias("node")).agg(
        F.count("*").alias("n_rows")
    )
    duplicate_ids = Lookup.of(row_counts.filter("n_rows > 1"))

    packed = pack(docs, node=column(id_column).cast("long"))
    canonical = roots.attach_to(packed, ["node"]).filter("root IS NULL")
    if not duplicate_ids.table.count():
        return unpack(canonical, {})
    canonical = duplicate_ids.attach_to(canonical, ["node"])
    min_text_row = F.min_by("row", F.struct(F.col("row")[text_column])).alias("row")
    deduplicated = canonical.filter("n_rows > 1").groupBy("node").agg(min_text_row)
    return unpack(
        canonical.filter("n_rows IS NULL")
        .select("row")
        .union(deduplicated.select("row")),
        {},
    )


def _compute_sketches_and_components(
    docs: DataFrame, settings: NearDuplicateSettings, id_column: str, text_column: str
) -> tuple[DataFrame, Lookup]:
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    sketches = stage(_compute_sketches(texts, settings))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    with_min_id = _min_id_per_shared_key(valid_sketches, "digest").attach_to(
        valid_sketches, ["digest"]
    )
    exact_edges = with_min_id.filter("doc_id > first_id").select("doc_id", "first_id")

    assignments = _assign_home_partitions(
        with_min_id.filter("first_id IS NULL OR doc_id = first_id")
    )
    members = stage(
        _with_chunk_and_text(assignments, _maybe_filed(texts, assignments), settings)
    )
    oversized = members.filter("is_crowded")
    if oversized.isEmpty():
        labels = _label_tiles(members, settings)
    else:
        labels = stage(
            _label_tiles(members.unionByName(_replicate_anchors(oversized)), settings)
        )
        labels = _merge_by_representatives(oversized, labels, settings)
        labels = labels.union(
            _label_tiles(_cross_chunk_tiles(oversized, labels, settings), settings)
        )
    return sketches, connected_components(
        exact_edges.union(labels.select("doc_id", "label"))
    )


def _compute_sketches(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    sketch_fn = partial(
        sketch_texts,
        n_words=settings.shingle_words,
        n_permutations=settings.n_permutations,
        band_rows=settings.band_rows,
        seed=settings.seed,
    )
    schema = "n_shingles long, digest binary, bands array<long>"
    sketch = make_text_udf(texts.sparkSession, sketch_fn, schema)(F.col("text"))
    return texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")


def _min_id_per_shared_key(df: DataFrame, key: str) -> Lookup:
    """Return the smallest id, as ``first_id``, for each key shared by multiple documents."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return Lookup.of(id_ranges.filter("first_id < last_id").select(key, "first_id"))


def _assign_home_partitions(sketches: DataFrame) -> DataFrame:
    """Return ``home``, ``doc_id`` and ``weight``, co-locating the documents of each LSH bucket.

    A bucket is identified by its smallest document id. Its partition key, ``home``, is the smallest
    id that shares a bucket with any of its documents.
    """
    banded = sketches.selectExpr(
        "doc_id", f"{_WEIGHT_SQL} AS weight", "explode(bands) AS bucket"
    )
    with_min_id = _min_id_per_shared_key(banded, "bucket").attach_to(banded, ["bucket"])
    buckets_by_doc = checkpoint(
        with_min_id.filter("first_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("weight").alias("weight"), F.collect_set("first_id").alias("firsts"))
    )
    memberships = buckets_by_doc.select("*", F.explode("firsts").alias("first_id"))
    partitions = Lookup.of(
        memberships.groupBy("first_id").agg(F.min(F.array_min("firsts")).alias("home"))
    )
    assignments = partitions.attach_to(memberships.drop("firsts"), ["first_id"])
    return checkpoint(assignments.select("home", "doc_id", "weight").distinct())


def _maybe_filed(texts: DataFrame, filed: DataFrame) -> DataFrame:
    """Filter texts to the ids in ``filed`` before any shuffle, allowing a few false positives."""
    id_hash = "xxhash64(doc_id)"
    flagged = flag_members(texts, id_hash, filed.selectExpr(id_hash), "may_be_filed")
    return flagged.filter("may_be_filed").select(*texts.columns)


def _with_chunk_and_text(
    filed: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Join the partition assignments in ``filed`` to their texts, with the chunk index as ``tile``."""
    n_chunks = F.ceil(F.sum("weight") / settings.chunk_shingles).alias("n_chunks")
    chunk_counts = Lookup.of(filed.groupBy("home").agg(n_chunks).filter("n_chunks > 1"))
    chunked = chunk_counts.attach_to(filed, ["home"]).selectExpr(
        "home",
        "doc_id",
        "n_chunks IS NOT NULL AS is_crowded",
        "pmod(xxhash64(doc_id), coalesce(n_chunks, 1)) AS tile",
    )
    # Use a shuffle hash join with the narrow rows as the build side to avoid sorting the texts.
    with_text = chunked.hint("shuffle_hash").join(texts, "doc_id").distinct()
    return with_text.withColumn("text_hash", F.xxhash64("text"))


def _replicate_anchors(crowded: DataFrame) -> DataFrame:
    """Replicate each oversized partition's lowest-id documents (anchors) to all of its chunks.

    A cluster spanning the whole partition then gets the same label in every chunk and needs no
    further comparison.
    """
    row_number = F.row_number().over(
        Window.partitionBy("home").orderBy("doc_id", "text_hash")
    )
    anchor_docs = crowded.withColumn("place", row_number).filter(
        F.col("place") <= N_ANCHORS
    )
    anchor = F.struct("doc_id", "text_hash", "text")
    anchor_lookup = Lookup.of(
        anchor_docs.groupBy("home").agg(F.collect_list(anchor).alias("anchors"))
    )
    chunks = crowded.select("home", "tile", "is_crowded").distinct()
    return anchor_lookup.attach_to(chunks, ["home"]).select(
        *chunks.columns, F.inline("anchors")
    )


def _merge_by_representatives(
    crowded: DataFrame, labels: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Merge labels across chunks by comparing each cluster's representative (lowest-id document).

    A large cluster without an anchor has a different label in every chunk; this unifies them. If
    the representatives span several chunks, the step repeats with at most half as many.
    """
    round_labels = labels
    while not crowded.isEmpty():
        assignments = _select_representatives(
            round_labels.join(crowded, _MEMBER_COLUMNS, "semi")
        )
        if assignments.isEmpty():
            break
        representatives = stage(
            _with_chunk_and_text(
                assignments, crowded.select("doc_id", "text"), settings
            )
        )
        crowded = representatives.filter("is_crowded")
        round_labels = stage(_label_tiles(representatives, settings))
        label_updates = round_labels.selectExpr(
            "home", "doc_id AS label", "label AS merged"
        )
        label_lookup = Lookup.of(
            label_updates.groupBy("home", "label").agg(F.min("merged").alias("merged"))
        )
        labels = label_lookup.attach_to(labels, ["home", "label"])
        labels = labels.withColumn("label", F.coalesce("merged", "label")).drop(
            "merged"
        )
    return labels


def _select_representatives(labels: DataFrame) -> DataFrame:
    """Return ``home``, ``doc_id`` and ``weight`` of the representatives in multi-cluster partitions.

    Singleton clusters are included only if the representatives still make up at most half of the
    partition's documents.
    """
    docs = labels.groupBy("home", "doc_id").agg(
        F.min("label").alias("label"), F.expr(f"max({_WEIGHT_SQL}) AS weight")
    )
    clusters = checkpoint(docs.groupBy("home", "label").agg(F.count("*").alias("size")))
    partition_stats = clusters.groupBy("home").agg(
        F.expr("count(*) AS n_groups"), F.expr("avg(size) AS mean")
    )
    with_stats = Lookup.of(partition_stats).attach_to(clusters, ["home"])
    eligible_clusters = with_stats.filter("n_groups > 1 AND greatest(size, mean) >= 2")
    representatives = docs.join(
        eligible_clusters.selectExpr("home", "label AS doc_id"), ["home", "doc_id"]
    )
    return checkpoint(representatives.drop("label"))


def _cross_chunk_tiles(
    crowded: DataFrame, labels: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build tiles covering every document pair in a partition that could still merge two clusters.

    Three lossless pruning rules limit the comparisons. Pairs within the partition's largest
    cluster (its core) are already connected. A document with too many exclusive shingles cannot
    match, e.g. when a partition is oversized only because of a common passage. Finally, a document
    cannot match outside its cluster if that cluster shares too few shingles with the others, e.g.
    with many copies of two similar templates.
    """
    labelled = labels.groupBy(*_MEMBER_COLUMNS, "n_shingles").agg(
        F.min("label").alias("label")
    )
    candidates = stage(
        labelled.join(
            _count_exclusive_shingles(crowded, settings), _MEMBER_COLUMNS, "left"
        )
        .filter(
            f"100 * (n_shingles - coalesce(n_own, 0)) >= {settings.min_percent} * n_shingles"
        )
        .join(crowded, _MEMBER_COLUMNS)
    )
    unresolved = _with_core(candidates, settings)
    if not unresolved.isEmpty():
        filtered_candidates = _filter_cross_group_candidates(
            unresolved.select(*candidates.columns), settings
        )
        unresolved = _with_core(filtered_candidates, settings)
    chunk_pairs = unresolved.selectExpr(
        "*",
        "IF(label = core, n_loose + pmod(text_hash, n_core), pmod(text_hash, n_loose)) AS own",
        "explode(sequence(0, IF(label = core, n_loose, n_loose + n_core) - 1)) AS other",
    )
    tile = F.expr("shiftleft(least(own, other), 32) + greatest(own, other)")
    return chunk_pairs.withColumn("tile", tile)


def _with_core(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Keep multi-cluster partitions, adding the ``core`` label and core and non-core chunk counts."""
    clusters = members.groupBy("home", "label").agg(
        F.expr(f"sum({_WEIGHT_SQL}) AS weight")
    )
    partition_stats = clusters.groupBy("home").agg(
        F.expr("max(struct(weight, label)).label AS core"),
        F.expr(f"ceil(max(weight) / {settings.chunk_shingles}) AS n_core"),
        F.expr(
            f"ceil((sum(weight) - max(weight)) / {settings.chunk_shingles}) AS n_loose"
        ),
    )
    return Lookup.of(partition_stats).attach_to(members, ["home"]).filter("n_loose > 0")


def _filter_cross_group_candidates(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep documents whose upper bound on cross-cluster Jaccard similarity meets the threshold.

    The bound assumes a document contains every shingle its cluster shares with other clusters.
    """
    cluster_shingles = stage(
        members.select("home", "label", _explode_shingles(members, settings)).distinct()
    )
    frequencies = cluster_shingles.groupBy("home", "shingle").agg(
        F.min("label").alias("label"), F.count("*").alias("n_groups")
    )
    exclusive = frequencies.filter("n_groups = 1").selectExpr(
        "home", "label", "-1 AS n"
    )
    count_deltas = cluster_shingles.selectExpr("home", "label", "1 AS n").union(
        exclusive
    )
    shared_counts = Lookup.of(
        count_deltas.groupBy("home", "label").agg(F.sum("n").alias("n_shared"))
    )
    min_sizes = Lookup.of(
        members.groupBy("home").agg(F.min("n_shingles").alias("smallest"))
    )
    with_bounds = min_sizes.attach_to(
        shared_counts.attach_to(members, ["home", "label"]), ["home"]
    )
    min_union_sql = "n_shingles + greatest(smallest - n_shared, 0)"
    candidates = with_bounds.filter(
        f"100 * n_shared >= {settings.min_percent} * ({min_union_sql})"
    )
    return candidates.select(*members.columns)


def _explode_shingles(members: DataFrame, settings: NearDuplicateSettings) -> Column:
    shingle_fn = partial(shingle_lists, n_words=settings.shingle_words)
    shingles = make_text_udf(members.sparkSession, shingle_fn, "array<long>")(
        F.col("text")
    )
    return F.explode_outer(shingles).alias("shingle")


def _count_exclusive_shingles(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Count the shingles exclusive to each document within its partition, as ``n_own``."""
    frequencies = (
        members.select(*_MEMBER_COLUMNS, _explode_shingles(members, settings))
        .groupBy("home", "shingle")
        .agg(
            *(F.min(name).alias(name) for name in _MEMBER_COLUMNS[1:]),
            F.count("*").alias("n_holders"),
        )
    )
    return (
        frequencies.filter("n_holders = 1")
        .groupBy(*_MEMBER_COLUMNS)
        .agg(F.count("*").alias("n_own"))
    )


def _label_tiles(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Cluster each tile by exact Jaccard similarity, with the cluster's smallest id as ``label``."""
    output_columns = [*_MEMBER_COLUMNS, "n_shingles", "label"]

    def iter_shingled_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        sets = (
            shingle_sets(texts, settings.shingle_words)
            for texts in slice_by_bytes(batch["text"])
        )
        keys = (batch[name].to_pylist() for name in ("tile", *_MEMBER_COLUMNS))
        return zip(*keys, chain.from_iterable(sets))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(rows, np.int64).reshape(-1, len(output_columns)).T),
            output_columns,
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, rows in groupby(
            chain.from_iterable(map(iter_shingled_rows, batches)), lambda row: row[:2]
        ):
            _, partition_keys, ids, text_hashes, sets = zip(*rows)
            labels = [
                ids[root_index]
                for root_index in cluster_by_jaccard(sets, settings.min_percent)
            ]
            buffer += zip(partition_keys, ids, text_hashes, map(len, sets), labels)
            if len(buffer) >= _LABEL_BATCH_SIZE:
                yield to_record_batch(buffer)
                buffer = []
        yield to_record_batch(buffer)

    partitioned = members.select("tile", *_MEMBER_COLUMNS, "text").repartition(
        "home", "tile"
    )
    schema = ", ".join(f"{name} long" for name in output_columns)
    return partitioned.sortWithinPartitions("home", "tile", "doc_id").mapInArrow(
        label_partition, schema
    )
