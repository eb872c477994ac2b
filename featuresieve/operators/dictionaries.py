"""Build category dictionaries for string features and encode strings as integer codes.

A dictionary is a DataFrame with ``feature``, ``category`` and ``code``. It can be as large as the
input, so codes are assigned by a distributed sort and it is only broadcast after a size check.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuresieve.functions.expressions import array_of, quote, quote_all, text_literal
from featuresieve.operators.folds import Folds
from featuresieve.operators.lookup import Lookup
from featuresieve.operators.ranking import POSITION, with_position

# Ordinal codes for categories not seen in training and for nulls.
UNSEEN_CODE = -1
MISSING_CODE = -2

HELD_OUT = "_held_out"


def category_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the non-null values of ``columns`` to ``keep``, ``feature`` and ``category``."""
    pairs = array_of(
        f"struct({text_literal(name)} AS f, {quote(name)} AS c)" for name in columns
    )
    typed_pairs = f"CAST({pairs} AS array<struct<feature: string, category: string>>)"
    return df.selectExpr(*quote_all(keep), f"inline({typed_pairs})").filter(
        "category IS NOT NULL"
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_df = category_values(df, columns)
    return values_df.groupBy("feature", "category").agg(F.expr("count(*) AS n_rows"))


def build_frequency_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes by descending ``n_rows``, breaking ties in code point order."""
    order_by = [F.desc("n_rows"), "category"]
    ranked_df = with_position(category_counts(df, columns), ["feature"], order_by)
    return ranked_df.selectExpr("feature", "category", "n_rows", f"{POSITION} AS code")


def build_ordinal_dictionary(
    df: DataFrame, columns: Sequence[str], folds: Folds | None = None
) -> DataFrame:
    """Assign zero-based codes in code point order.

    With ``folds``, one pass builds a dictionary per ``HELD_OUT`` fold, fitted on the other folds.
    """
    if folds:
        group_cols = ["feature", HELD_OUT]
        categories_df = _training_categories(df, columns, folds)
    else:
        group_cols = ["feature"]
        categories_df = category_values(df, columns).distinct()
    ranked_df = with_position(categories_df, group_cols, ["category"])
    return ranked_df.selectExpr(*group_cols, "category", f"{POSITION} AS code")


def index_strings(
    df: DataFrame, dictionary: Lookup, columns: Sequence[str]
) -> DataFrame:
    """Replace strings with their codes; null and unseen values get the highest code plus one."""
    cardinalities = dict(dictionary.table.groupBy("feature").count().collect())
    return _encode(
        df, dictionary, {name: str(cardinalities.get(name, 0)) for name in columns}
    )


def encode_ordinals(
    df: DataFrame, dictionary: Lookup, columns: Sequence[str]
) -> DataFrame:
    """Replace strings with their codes, falling back to ``UNSEEN_CODE`` or ``MISSING_CODE``.

    With per-fold dictionaries, each row's ``HELD_OUT`` value selects the dictionary to use.
    """
    template = "IF({} IS NULL, {}, {})"
    fallbacks = {
        name: template.format(quote(name), MISSING_CODE, UNSEEN_CODE)
        for name in columns
    }
    return _encode(df, dictionary, fallbacks)


def _training_categories(
    df: DataFrame, columns: Sequence[str], folds: Folds
) -> DataFrame:
    """For each held-out fold, return the categories that occur in at least one other fold."""
    fold_col = quote(folds.column)
    return (
        category_values(df, columns, keep=[folds.column])
        .groupBy("feature", "category")
        .agg(
            F.expr(f"min({fold_col}) AS first_fold"),
            F.expr(f"max({fold_col}) AS last_fold"),
        )
        .selectExpr("*", f"explode({folds.all_numbers}) AS {HELD_OUT}")
        .filter(f"first_fold != {HELD_OUT} OR last_fold != {HELD_OUT}")
        .select("feature", HELD_OUT, "category")
    )


def _encode(df: DataFrame, dictionary: Lookup, fallbacks: dict[str, str]) -> DataFrame:
    fold_keys = [HELD_OUT] if HELD_OUT in dictionary.table.columns else []
    select_exprs = {name: quote(name) for name in df.columns}
    for i, (name, fallback) in enumerate(fallbacks.items()):
        code_lookup = dictionary.view(
            f"feature = {text_literal(name)}",
            [*fold_keys, f"category AS {quote(name)}", f"code AS _code_{i}"],
        )
        df = code_lookup.attach_to(df, [*fold_keys, name])
        select_exprs[name] = f"int(coalesce(_code_{i}, {fallback})) AS {quote(name)}"
    return df.selectExpr(*select_exprs.values())
