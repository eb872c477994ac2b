from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from featuresieve.llm.queries import quality_verdicts
from featuresieve.llm.repetition import (
    drop_low_quality,
    evaluate_quality,
    measure_texts,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_random_text,
    read_table_rows,
    read_document_texts,
    split_words,
)
from tests.support import make_df, get_query_plan


def compute_reference_metrics(text, lengths=(2, 3, 5, 7, 10)) -> dict:
    words = split_words(text)
    lines = (text or "").split("\n")

    def get_duplicate_ngram_words(n: int) -> list[str]:
        ngrams = list(zip(*(words[offset:] for offset in range(n))))
        counts = Counter(ngrams)
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return [
            words[index]
            for index in {start + offset for start in starts for offset in range(n)}
        ]

    duplicate_lines = [
        line
        for index, line in enumerate(lines)
        if split_words(line) and line in lines[:index]
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(get_duplicate_ngram_words(3)),
        "dup_line_chars": sum(
            len(word) for line in duplicate_lines for word in split_words(line)
        ),
        **{
            f"dup_{n}gram_chars": sum(map(len, get_duplicate_ngram_words(n)))
            for n in lengths
        },
    }


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\u00e9\U0001f600#  \t\n\n\u00a0", max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_batch_metrics_match_per_text_reference(texts):
    metrics = measure_texts(pa.array(["skipped", *texts])[1:], (2, 3, 5, 7, 10))
    assert metrics.to_pylist() == [compute_reference_metrics(text) for text in texts]


def test_metrics_match_reference_for_edge_cases_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 200_000) + " " + make_random_text(1, 500),
    ]
    rows = evaluate_quality(make_df(spark, enumerate(texts), DOCS_SCHEMA)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert compute_reference_metrics(row.text).items() <= row.asDict().items()
        assert row.kept == (row.doc_id == len(EDGE_CASE_TEXTS)) != row.base_failed


def test_rules_reject_violations_and_accept_texts_at_threshold(spark):
    # Synthetic texts with deliberate quality defects.
    long_words = " ".join(letter * 40 for letter in "abc")
    cases = {
        make_random_text(1, 50): None,
        make_random_text(1, 49): "few_words",
        "a " * 30 + make_random_text(1, 30): None,
        "a " * 31 + make_random_text(1, 30): "repeated_words",
        make_random_text(1, 60) + f"\n{'x' * 300}\nand" * 2: "repeated_lines",
        f"{long_words} {make_random_text(1, 24)} {' '.join('defghijklmnopqrstuvwxyz')} {long_words}": (
            "repeated_3grams"
        ),
        make_random_text(1, 60).replace(" ", " | "): "symbols",
    }
    quality_df = evaluate_quality(make_df(spark, enumerate(cases), DOCS_SCHEMA))
    assert {row.text: row.failed_rule for row in quality_df.collect()} == cases


def test_passages_repeated_within_line_fail_only_long_ngram_rules(spark):
    # Synthetic, deliberately repetitive texts of 200 equal-length words.
    def make_text(n_passages: int, passage_length: int) -> str:
        words = (f"w{n:03}" for n in range(200))
        passages = [
            [next(words) for _ in range(passage_length)] for _ in range(n_passages)
        ]
        repetitive_prefix = [
            word for passage in passages * 2 for word in [*passage, next(words)]
        ]
        return " ".join([*repetitive_prefix, *words][:200])

    cases = {
        make_text(1, 44): "repeated_5grams",
        make_text(8, 5): None,
        make_text(9, 5): "repeated_5grams",
        make_text(5, 7): None,
        make_text(4, 9): "repeated_7grams",
        make_text(1, 30): None,
        make_text(1, 31): "repeated_10grams",
    }
    rows = evaluate_quality(make_df(spark, enumerate(cases), DOCS_SCHEMA)).collect()
    assert {row.text: row.failed_rule for row in rows} == cases
    assert not any(row.base_failed or row.n_dup_lines or row.n_symbols for row in rows)


def test_ngram_rules_ignore_duplicate_lines_but_detect_repeated_passages(spark):
    # Synthetic, deliberately repetitive texts.
    def make_words(start: int, end: int) -> str:
        return " ".join(f"w{n:03}" for n in range(start, end))

    cases = {
        f"{make_words(0, 22)}\n{make_words(22, 78)}\n{make_words(0, 22)}": None,
        f"{make_words(0, 4)}\n{make_words(4, 80)} {make_words(30, 46)}\n{make_words(0, 4)}": "repeated_10grams",
    }
    quality_df = evaluate_quality(
        make_df(spark, enumerate(cases), DOCS_SCHEMA).coalesce(1)
    )
    assert {row.text: row.failed_rule for row in quality_df.collect()} == cases


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, make_random_text(1, 60), "own", "x")] * 2 + [(2, None, None, None)]
    docs_df = make_df(spark, rows, f"{DOCS_SCHEMA}, kept string, `a.b` string")
    assert sorted(row.kept for row in evaluate_quality(docs_df).collect()) == [
        False,
        True,
        True,
    ]
    assert [tuple(row) for row in drop_low_quality(docs_df).collect()] == rows[:2]
    assert evaluate_quality(docs_df.filter("doc_id = 9")).collect() == []


def test_job_matches_reference_metrics_and_quality_labels(spark, sample_data):
    texts = read_document_texts(sample_data)
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, sample_data).collect()
    }
    assert rows_by_id.keys() == texts.keys()
    for doc_id, row in rows_by_id.items():
        assert compute_reference_metrics(texts[doc_id]).items() <= row.asDict().items()
    for label in read_table_rows(sample_data, "labels"):
        row = rows_by_id[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_plan_computes_metrics_once_without_shuffle(spark, sample_data, capsys):
    plan = get_query_plan(
        evaluate_quality(spark.read.parquet(f"{sample_data}/documents.parquet")), capsys
    )
    assert plan.count("on_batches(") == 1 and "Exchange" not in plan
