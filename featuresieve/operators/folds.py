"""Cross-validation folds: each row is test data for its own fold and training data for the rest."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuresieve.functions.expressions import quote
from featuresieve.layout import Layout
from featuresieve.operators.splits import key_order, assign_tiles_by_boundaries

# Sentinel for the held-out fold when fitting on all rows.
NO_FOLD = 0


@dataclass(frozen=True)
class Folds:
    """The fold column name and the number of folds. Folds are numbered from 1."""

    column: str = "_fold"
    count: int = 5

    @property
    def numbers(self) -> range:
        return range(1, self.count + 1)

    @property
    def all_numbers(self) -> str:
        """``numbers`` as a SQL array."""
        return f"sequence(1, {self.count})"

    def assign(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Assign stratified, contiguous folds in key order, keeping a client's rows together."""
        return assign_tiles_by_boundaries(
            df, layout.label, key_order(layout.keys), self.column, self.count
        )

    def training_counts(
        self, df: DataFrame, label_col: str
    ) -> dict[int, tuple[int, int]]:
        """For each held-out fold, count the class 0 and class 1 rows in all other folds."""
        counts = (
            df.groupBy(quote(self.column), F.expr(f"int({quote(label_col)})"))
            .count()
            .collect()
        )
        return {
            held_out: tuple(
                sum(
                    n
                    for fold, label, n in counts
                    if fold != held_out and label == target_class
                )
                for target_class in (0, 1)
            )
            for held_out in self.numbers
        }
