"""Key and label column definitions for a table. All other columns are features."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame

from featuresieve.errors import SelectionError
from featuresieve.functions.expressions import is_finite, quote, quote_all


class LabelKind(StrEnum):
    BINARY = "binary"
    MULTICLASS = "multiclass"
    CONTINUOUS = "continuous"


@dataclass(frozen=True)
class Layout:
    """Column roles of a labelled table. The default grain is one snapshot per client and date."""

    keys: tuple[str, ...] = ("epk_id", "report_dt")
    label: str = "target"
    label_kind: LabelKind = LabelKind.BINARY

    @property
    def key_and_label(self) -> list[str]:
        return [*self.keys, self.label]

    @property
    def key_is_filled(self) -> str:
        """SQL predicate that checks all key columns are non-null."""
        return " AND ".join(f"{key} IS NOT NULL" for key in quote_all(self.keys))

    @property
    def label_is_valid(self) -> str:
        """SQL predicate that checks the label is valid for ``label_kind``. Never null."""
        label = quote(self.label)
        condition = {
            LabelKind.BINARY: f"{label} IN (0, 1)",
            LabelKind.MULTICLASS: f"{label} IS NOT NULL",
            LabelKind.CONTINUOUS: is_finite(label),
        }[self.label_kind]
        return f"coalesce({condition}, false)"

    def require_columns(self, df: DataFrame) -> None:
        missing_columns = [
            name for name in self.key_and_label if name not in df.columns
        ]
        if missing_columns:
            raise SelectionError(
                f"the table lacks the key or label columns {missing_columns}"
            )

    def features(self, df: DataFrame) -> list[str]:
        """Return the feature column names in schema order."""
        self.require_columns(df)
        return [name for name in df.columns if name not in self.key_and_label]


DEFAULT_LAYOUT = Layout()
