"""Extract the main text of web pages with a tree-structured model trained on labelled pages.

A labelled page is HTML in which ``data-content="true"`` marks the article and
``data-content="false"`` marks any non-content block inside it. Extraction is a single pass with no
shuffle; the model has only a few thousand parameters and is serialized with the tasks.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuresieve.llm.batches import make_text_udf
from featuresieve.llm.columns import column, text_or_empty
from featuresieve.llm.dom import LABEL_ATTRIBUTE, parse_page
from featuresieve.llm.dom_features import DomForest
from featuresieve.llm.tree_model import TreeModel

# Tags and attributes that may indicate non-content blocks inside an article.
_NON_PLAIN_MARKUP_PATTERN = r"(?i)<(aside|div|footer|form|header|nav|section)\b|\s(class|id|role|style)=|\shidden>"


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training on a deterministic sample of at most ``max_pages`` labelled pages."""

    max_pages: int = 1000
    n_steps: int = 80
    penalty: float = 0.1


def label_plain_articles(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Select and auto-label pages that have exactly one ``article``, containing only text."""
    html = column(html_column)
    article = F.regexp_extract(html, r"(?is)<article\b[^<>]*+>(.*)</article>", 1)
    has_one_article = F.regexp_count(html, F.lit(r"(?i)<article\b")) == 1
    plain_pages = pages.filter(
        F.when(
            has_one_article, (article != "") & ~article.rlike(_NON_PLAIN_MARKUP_PATTERN)
        )
    )
    labelled_html = F.regexp_replace(
        html, r"(?i)<article\b", f'$0 {LABEL_ATTRIBUTE}="true"'
    )
    return plain_pages.withColumn(html_column, labelled_html)


def fit_content_model(
    labelled_pages: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    html_column: str = "html",
) -> TreeModel:
    """Train the model on deduplicated labelled pages, ignoring null and empty ones."""
    pages = labelled_pages.select(text_or_empty(html_column).alias("html")).filter(
        "html != ''"
    )
    pages = pages.withColumn("draw", F.xxhash64("html"))
    sample_hashes = (
        pages.select("draw").distinct().orderBy("draw").limit(settings.max_pages)
    )
    max_hash = sample_hashes.agg(F.max("draw")).first()[0]
    if max_hash is None:
        raise ValueError("there are no labelled pages to train on")
    sample = pages.filter(F.col("draw") <= max_hash).distinct().collect()
    forest = DomForest([parse_page(row.html) for row in sorted(sample)])
    return TreeModel.fit(forest, settings.n_steps, settings.penalty)


def extract_main_text(
    pages: DataFrame, model: TreeModel, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the text of all elements whose content probability exceeds 0.5.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space in
    document order. Null or empty HTML, or a page without content, yields an empty string.
    Malformed markup and arbitrarily deep nesting are supported, and training labels are ignored.
    Duplicate rows are preserved, empty input returns no rows, and an existing ``text`` column is
    overwritten.
    """
    extract_udf = make_text_udf(
        pages.sparkSession, partial(main_texts, model=model), "string"
    )
    return pages.withColumn("text", extract_udf(text_or_empty(html_column)))


def main_texts(htmls: pa.Array, model: TreeModel) -> pa.Array:
    pages = [parse_page(html) for html in htmls.to_pylist()]
    forest = DomForest(pages)
    is_content = (model.content_marginals(forest) > 0.5).tolist()
    page_masks = (is_content[start:end] for start, end in pairwise(forest.bounds))
    return pa.array(
        [page.text_of(mask) for page, mask in zip(pages, page_masks)], pa.string()
    )
