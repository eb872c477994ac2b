"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes its full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuresieve.llm.bpe import encode_texts
from featuresieve.llm.mixing import mix_sources, word_count
from featuresieve.llm.near_duplicates import (
    NearDuplicateSettings,
    group_near_duplicates,
)
from featuresieve.llm.pii import BASE_KINDS, find_personal_data
from featuresieve.llm.repetition import evaluate_quality
from featuresieve.llm.search import quantize, top_inner_products
from featuresieve.llm.token_files import read_token_files, write_token_files
from featuresieve.llm.url_rules import ALLOW, BLOCK, SiteRule, classify_urls, mine_rules
from featuresieve.queries.common import read_table
from featuresieve.sources.workspace import make_unique_path, stage

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def repartition_if_small(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a newly read table by id if its scan has too few partitions to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, id_column)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors of every 20th embedding, by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), scale=64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 20"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    encoded = encode_texts(
        _read_texts(spark, data_dir), WORD_TOKENIZER, packed=True, decode=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token ids and return a per-document index of the files."""
    output_dir = make_unique_path(spark, "token-files")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, output_dir, BYTE_TOKENIZER, END_OF_DOCUMENT)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it.

    Uses four-word shingles and a similarity threshold of 0.8.
    """
    return group_near_duplicates(
        _read_texts(spark, data_dir), NearDuplicateSettings(shingle_words=4)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to rules mined from labeled pages.

    Labels are joined to pages on id. A page is unwanted if it is labeled low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id AS page_id", "quality = 0 OR toxic = 1 AS unwanted"
    )
    return classify_urls(
        pages, SITE_RULES, mine_rules(pages.join(labels, "page_id"))
    ).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    results = evaluate_quality(_read_texts(spark, data_dir)).drop("text")
    detail_columns = [
        "failed_rule",
        *(name for name in results.columns if name.startswith("dup_")),
    ]
    return results.select(
        *(name for name in results.columns if name not in detail_columns),
        *detail_columns,
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to rebalance sources, with a budget equal to the corpus word count."""
    documents = read_table(spark, data_dir, "documents")
    word_counts = stage(
        documents.select("doc_id", "source", word_count(documents).alias("n_tokens"))
    )
    return mix_sources(word_counts, F.col("n_tokens"))
