"""Quality filters based on the fraction of a text covered by repeated n-grams and duplicate lines.

Metrics are computed independently for each text, so the operator runs in one pass with no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuresieve.llm.batches import (
    to_byte_buffers,
    prefix_sums,
    struct_array,
    segment_sums,
    make_text_udf,
)
from featuresieve.llm.columns import text_or_empty
from featuresieve.llm.words import Words, extend_rolling_hash, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to be kept. Coverage is a fraction of its word characters.

    Every occurrence of a repeated n-gram counts, including the first. Short n-grams repeat in any
    long prose, so their thresholds are higher. Words in a repeated long n-gram also count towards
    ``max_repeat_percent``, so its threshold must be well below that to have any effect.

    For duplicate lines, only occurrences after the first count. These are excluded from the checks
    on n-grams longer than three words and left to ``max_line_coverage``, so a short text can
    contain the same line twice.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.8, 3: 0.55, 5: 0.4, 7: 0.35, 10: 0.3}
    )
    max_line_coverage: float = 0.3
    max_symbols_per_word: float = 0.1

    def __post_init__(self):
        if min(self.max_ngram_coverage, default=2) < 2:
            raise ValueError("an n-gram has at least two words")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add quality metrics and pass/fail columns, computed over each full text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines`` and ``dup_line_chars``: lines that contain a word and duplicate an earlier one;
    - ``n_repeat_words``: words in three-word windows that occur more than once;
    - ``dup_<n>gram_chars``: code points of the words in n-grams that occur more than once;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``failed_rule`` (the first rule violated, or null) and ``kept``.

    Null or empty text has no words and fails. A value exactly at a threshold passes. Duplicate rows
    are preserved and get the same result, empty input returns no rows, and existing columns with
    the same names are overwritten.
    """
    return docs.withColumns(_verdict_columns(docs, rules, text_column))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    return docs.filter(_verdict_columns(docs, rules, text_column)["kept"])


def _verdict_columns(
    docs: DataFrame, rules: QualityRules, text_column: str
) -> dict[str, Column]:
    lengths = sorted(rules.max_ngram_coverage)
    metric_names = [*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in lengths)]
    passage_fields = {n: f"passage_{n}gram_chars" for n in lengths if n > REPEAT_WINDOW}
    coverage_fields = {n: f"dup_{n}gram_chars" for n in lengths} | passage_fields
    schema = ", ".join(
        f"{name} long" for name in [*metric_names, *passage_fields.values()]
    )
    compute_metrics = partial(
        measure_texts, lengths=lengths, passage_lengths=list(passage_fields)
    )
    metrics = make_text_udf(docs.sparkSession, compute_metrics, schema)(
        text_or_empty(text_column)
    )
    n_words = metrics["n_words"]
    word_chars = metrics["word_chars"]

    violations = {
        "few_words": n_words < rules.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > rules.max_repeat_percent * n_words,
        "repeated_lines": metrics["dup_line_chars"]
        > rules.max_line_coverage * word_chars,
        **{
            f"repeated_{n}grams": metrics[coverage_fields[n]] > threshold * word_chars
            for n, threshold in sorted(rules.max_ngram_coverage.items())
        },
        "symbols": metrics["n_symbols"] > rules.max_symbols_per_word * n_words,
    }
    failed_rule = F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in violations.items())
    )
    return {name: metrics[name] for name in metric_names} | {
        "base_failed": violations["few_words"] | violations["repeated_words"],
        "kept": failed_rule.isNull(),
        "failed_rule": failed_rule,
    }


def measure_texts(
    texts: pa.Array, lengths: Sequence[int], passage_lengths: Sequence[int] = ()
) -> pa.StructArray:
    """Compute the ``evaluate_quality`` metrics for one batch of texts.

    For each n in ``passage_lengths`` (a subset of ``lengths``), ``passage_<n>gram_chars`` is
    ``dup_<n>gram_chars`` excluding lines that duplicate an earlier line.
    """
    data, offsets = to_byte_buffers(texts)
    words = split_words(data, offsets)
    char_offsets = prefix_sums((data & 0xC0) != 0x80)
    word_chars = char_offsets[words.ends] - char_offsets[words.starts]
    symbol_positions = np.flatnonzero(
        np.isin(data, np.frombuffer(SYMBOLS, np.uint8), kind="sort")
    )
    ngram_masks = dict(
        _iter_repeated_ngram_masks(words, max([REPEAT_WINDOW, *lengths]))
    )
    dup_chars, line_bounds, in_dup_line = _count_duplicate_line_chars(
        texts, words, word_chars
    )
    return struct_array(
        n_words=np.diff(words.bounds),
        word_chars=segment_sums(word_chars, words.bounds),
        n_symbols=np.diff(np.searchsorted(symbol_positions, offsets)),
        n_dup_lines=segment_sums(dup_chars > 0, line_bounds),
        n_repeat_words=segment_sums(ngram_masks[REPEAT_WINDOW], words.bounds),
        dup_line_chars=segment_sums(dup_chars, line_bounds),
        **{
            f"dup_{n}gram_chars": segment_sums(
                word_chars * ngram_masks[n], words.bounds
            )
            for n in lengths
        },
        **{
            f"passage_{n}gram_chars": segment_sums(
                word_chars * (ngram_masks[n] & ~in_dup_line), words.bounds
            )
            for n in passage_lengths
        },
    )


def _iter_repeated_ngram_masks(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n, mask)`` for n from 2 to ``max_n``, marking words in n-grams repeated in a text.

    An n-gram can only repeat if its first n - 1 words do, so only those rolling hashes are extended.
    """
    text_indices = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    text_end = words.bounds[text_indices + 1]
    starts = np.arange(len(text_indices))
    hashes = extend_rolling_hash(text_indices.astype(np.uint64), words.hashes)
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= text_end[starts]
        starts = starts[in_bounds]
        hashes = extend_rolling_hash(hashes[in_bounds], words.hashes[starts + n - 1])
        ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]

        mask = np.zeros(len(text_indices), bool)
        for offset in range(n):
            mask[starts + offset] = True
        yield n, mask


def _count_duplicate_line_chars(
    texts: pa.Array, words: Words, word_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count word characters in lines that duplicate an earlier line of the same text.

    Returns the count per line (0 for non-duplicates), each text's line offsets, and a mask of the
    words in duplicate lines.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = lines_by_text.value_parent_indices().to_numpy()
    # Every line except the last in each text is followed by a newline.
    line_starts = (
        prefix_sums(pc.binary_length(lines).to_numpy() + 1)[:-1] - text_indices
    )
    line_word_bounds = np.append(
        np.searchsorted(words.starts, line_starts), len(word_chars)
    )
    char_counts = segment_sums(word_chars, line_word_bounds)

    line_keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    char_counts[np.unique(line_keys, return_index=True)[1]] = 0
    return (
        char_counts,
        lines_by_text.offsets.to_numpy(),
        np.repeat(char_counts > 0, np.diff(line_word_bounds)),
    )
