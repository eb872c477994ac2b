"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Edge cases are handled as documented by each
stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuresieve.llm.batches import make_text_udf
from featuresieve.llm.bpe import encode_texts
from featuresieve.llm.columns import pack, unpack
from featuresieve.llm.mixing import mix_sources
from featuresieve.llm.near_duplicates import drop_near_duplicates
from featuresieve.llm.pii import redact_personal_data
from featuresieve.llm.queries import WORD_TOKENIZER, repartition_if_small
from featuresieve.llm.repetition import drop_low_quality
from featuresieve.llm.words import count_words
from featuresieve.queries.common import read_table
from featuresieve.sources.workspace import stage

TRAINING_ORDER = ("mix_position", "doc_id")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and symbol-heavy documents."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text becomes empty."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources using the input word count as the budget, and sort in training order.

    Documents from small sources may be repeated, and documents from large sources may be dropped.
    """
    return _sample_source_mix(spark, docs).orderBy(*TRAINING_ORDER).select("row.*")


def _mix_with_positions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the same sample as ``mix``, unsorted and with a ``mix_position`` column."""
    return unpack(
        _sample_source_mix(spark, docs), {"mix_position": F.col("mix_position")}
    )


def _sample_source_mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    packed_df = pack(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    n_words = make_text_udf(spark, count_words, "long")(
        F.coalesce("row.text", F.lit(""))
    )
    return mix_sources(packed_df, n_words)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE token ids and a SHA-256 hash of the decoded text."""
    encoded_df = encode_texts(docs, WORD_TOKENIZER, decode=True)
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory.

    Rows are returned in training order: by ``mix_position`` (the last column), then ``doc_id``.
    Neither repartitioning nor reading Parquet preserves row order, so the position is stored in a
    column and the rows are sorted once, at the end.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        transform = _mix_with_positions if stage_fn is mix else stage_fn
        docs = stage(transform(spark, repartition_if_small(docs, "doc_id"), sf_dir))
    return unpack(pack(docs), {"mix_position": F.col("row.mix_position")}).orderBy(
        *TRAINING_ORDER
    )
