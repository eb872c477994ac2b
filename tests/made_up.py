"""Small synthetic versions of the standard tables. No client, run or value is real.

Labels depend on ``income_amt``, ``card_util_rate`` and ``segment``; all other features are noise.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from featuresieve.queries.common import MART_STRING_COLUMNS

NAN = math.nan
SIGNAL_FEATURES = {"income_amt", "card_util_rate", "segment"}
SKEWED_CLIENT_ID = 0
MONTHS = [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]
EDGES = [500, 1000, 2500]
SEGMENTS = ["mass", "Mass", "mass ", "premium"]

# Deliberate edge cases. The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    "null",
    "NaN",
    " a",
    "café",
    "café",
    'a "b",\nc\\',
    "￮",
    "\U0001f600",
]

KEY_SCHEMA = "epk_id bigint, report_dt date"
MART_FEATURES_SCHEMA = f"""age_years int, {", ".join(f"{name} string" for name in MART_STRING_COLUMNS)},
    income_amt decimal(18, 2), login_qty_30d int, txn_qty_1m bigint, card_util_rate double,
    loan_rate float, payroll_nflag tinyint"""
CANDIDATE_FEATURES_SCHEMA = """income_amt double, segment string, calls_qty double, card_util_rate double,
    payroll_nflag double, age_years double, travel_amt_12m double, branch_code string,
    loyalty_nv double, closed_nflag double, town_size bigint"""
SMALL_FEATURES_SCHEMA = """age_years int, segment string, channel string, income_amt double, txn_qty_1m int,
    card_util_rate double, loyalty_nv double, autopay_nflag tinyint"""
LEGACY_FEATURES_SCHEMA = """income_amt decimal(18, 2), card_util_rate double, segment string,
    visits_qty smallint, fee_rate_qty double, is_resident boolean, opened_dt date,
    product_codes array<string>, old_score_nv double, old_remark string, grade string,
    desk_code string, office_code string, town_name string, limit_amt string, manager_note string,
    sample_weight double, grade_indexed double"""
LAUNCHES_SCHEMA = """run_id bigint, job_kind string, input_name string, output_name string,
    input_features int, input_rows bigint, num_features int, step decimal(4, 2), num_trees int,
    max_depth int, max_bins int, min_instances_per_node int, subsample bigint"""
SCORES_SCHEMA = """run_name string, n_features int, set_name string, target int, probability double,
    scored_at timestamp"""


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_standard_tables() -> dict[str, pa.Table]:
    mart = make_labelled_table(MART_FEATURES_SCHEMA, 900)
    return {
        "feature_mart": mart,
        "feature_feed": feed(),
        "potential_features": make_labelled_table(CANDIDATE_FEATURES_SCHEMA, 900),
        "spend_mart": make_labelled_table(
            SMALL_FEATURES_SCHEMA, 900, _spend_label, "double"
        ),
        "product_mart": make_labelled_table(SMALL_FEATURES_SCHEMA, 900, _product_label),
        "legacy_mart": make_labelled_table(LEGACY_FEATURES_SCHEMA, 600),
        "split_keys": _make_key_list(mart),
        "model_scores": _make_scores(),
        "selection_runs": _make_launches(),
        "importance_log": _make_importance_log(),
        "fold_scores": _make_fold_scores(),
    }


def _binary_label(strength: float) -> int:
    return int(strength > 0.9)


def _spend_label(strength: float) -> float:
    return 0.0 if strength < -1 else round(900 + 700 * strength, -1)


def _product_label(strength: float) -> int:
    return 10 * sum(strength > threshold for threshold in (-0.5, 0.8, 2.2)) - 10


def make_labelled_table(
    features_schema: str, n_rows: int, label_fn=_binary_label, label_type: str = "int"
) -> pa.Table:
    """Generate ``n_rows`` valid snapshots, edge cases, and a hot key with a third of all rows."""
    rng = random.Random(n_rows)
    fields = StructType.fromDDL(features_schema).fields
    valid_rows = [
        _make_snapshot(rng, fields, label_fn, 1 + i // 3, MONTHS[i % 3])
        for i in range(n_rows)
    ]
    skewed_rows = [
        _make_snapshot(rng, fields, label_fn, SKEWED_CLIENT_ID, MONTHS[0])
        for _ in range(n_rows // 2)
    ]
    invalid_labels = [None, -1, 2] if label_fn is _binary_label else [None]
    invalid_labels += [NAN, math.inf] if label_type == "double" else []
    edge_cases = [
        *valid_rows[:5],
        *[valid_rows[0]] * 20,
        {**valid_rows[10], "target": None},
        {**valid_rows[11], "segment": "restated"},
        *[
            {**valid_rows[12], "epk_id": -1, "card_util_rate": missing}
            for missing in (None, NAN)
        ],
        *[{**valid_rows[13], "epk_id": -2, "card_util_rate": NAN}] * 2,
        *[
            {**valid_rows[14], "epk_id": -3, "segment": segment}
            for segment in (None, "")
        ],
        *[{**valid_rows[15], "epk_id": None}] * 2,
        {**valid_rows[16], "report_dt": None},
        *[
            {**valid_rows[17], "epk_id": -10 - i, "target": label}
            for i, label in enumerate(invalid_labels)
        ]
        * 2,
    ]
    if label_fn is _spend_label:
        nearest_by_edge = {
            edge: min(valid_rows, key=lambda row: abs(row["target"] - edge))
            for edge in EDGES
        }
        edge_cases += [
            {**row, "epk_id": -edge, "target": edge}
            for edge, row in nearest_by_edge.items()
        ]
    rows = valid_rows + skewed_rows + edge_cases
    rng.shuffle(rows)
    return make_arrow_table(
        rows, f"{KEY_SCHEMA}, target {label_type}, {features_schema}"
    )


def _make_snapshot(
    rng: random.Random, fields, label_fn, client_id: int, month: date
) -> dict:
    income = rng.gauss(0, 1)
    utilization = rng.gauss(0, 1)
    segment = rng.choice(SEGMENTS)
    strength = (
        1.2 * income
        + 0.7 * utilization
        + 1.5 * (segment == "premium")
        - 0.4
        + rng.gauss(0, 0.3)
    )
    signal_values = {
        "income_amt": 5000 + 1000 * income,
        "card_util_rate": 0.5 + utilization / 8,
    }
    row = {"epk_id": client_id, "report_dt": month, "target": label_fn(strength)}
    for field in fields:
        value = (
            segment
            if field.name == "segment"
            else _generate_value(rng, field, signal_values.get(field.name))
        )
        if rng.random() < (0.02 if field.name in SIGNAL_FEATURES else 0.2):
            value = rng.choice([None, NAN]) if isinstance(value, float) else None
        row[field.name] = 0.0 if field.name == "closed_nflag" else value
    return row


def _generate_value(rng: random.Random, field: StructField, signal_value: float | None):
    number = rng.gauss(0, 3) if signal_value is None else signal_value
    match field.name, field.dataType:
        case "old_remark" | "old_score_nv", _:
            return None
        case "town_name" | "manager_note", _:
            return f"{rng.randrange(400)} " * rng.choice([1, 1, 300])
        case "branch_code", _:
            return rng.choice([*EDGE_CASE_STRINGS * 5, f"rare {rng.randrange(30)}"])
        case name, data_type if name.endswith("_nflag"):
            return float(number > 0) if data_type == DoubleType() else int(number > 0)
        case _, StringType():
            return rng.choice(EDGE_CASE_STRINGS)
        case _, DecimalType():
            return Decimal(f"{number:.2f}")
        case _, IntegralType():
            return round(number)
        case _, BooleanType():
            return number > 0
        case _, DateType():
            return rng.choice(MONTHS)
        case _, ArrayType():
            return rng.choice([[], [None], ["a", None], [None, "a"]])
    return number


def feed(n_rows: int = 500) -> pa.Table:
    """Generate out-of-order deliveries with updates, duplicates and unseen categories."""
    rng = random.Random(5)
    fields = StructType.fromDDL(MART_FEATURES_SCHEMA).fields
    rows = []
    for delivery_id in rng.sample(range(10_000), n_rows):
        client_id = rng.choice(
            [SKEWED_CLIENT_ID, rng.randrange(250, 350), rng.randrange(250, 350)]
        )
        row = _make_snapshot(
            rng,
            fields,
            _binary_label,
            client_id,
            rng.choice([*MONTHS, date(2025, 1, 31)]),
        )
        loaded_at = datetime(2025, 2, 1, tzinfo=UTC) + timedelta(
            days=rng.randrange(4) * 30
        )
        null_overrides = rng.choice(
            [{}] * 12 + [{"epk_id": None}, {"report_dt": None}, {"target": None}]
        )
        unseen_categories = rng.choice(
            [{}] * 9 + [{"channel": "new"}, {"channel": "NULL"}, {"segment": ""}]
        )
        rows.append(
            row
            | null_overrides
            | unseen_categories
            | {"delivery_id": delivery_id, "loaded_at": loaded_at}
        )
    schema = f"delivery_id bigint, loaded_at timestamp, {KEY_SCHEMA}, target int, {MART_FEATURES_SCHEMA}"
    return make_arrow_table(rows + rng.choices(rows, k=40), schema)


def _make_key_list(mart: pa.Table) -> pa.Table:
    rng = random.Random(6)
    keys = mart.select(["epk_id", "report_dt"]).to_pylist()
    split_keys = [
        *rng.choices(keys, k=len(keys)),
        {"epk_id": 10**9, "report_dt": MONTHS[0]},
    ]
    rows = [
        {**key, "tile": rng.choice([None, 0, 1, 1, 2, 3, 4, 5])} for key in split_keys
    ]
    return make_arrow_table(rows, f"{KEY_SCHEMA}, tile int")


def _make_scores() -> pa.Table:
    rng, rows = random.Random(7), []
    midnight = datetime(2025, 1, 2, tzinfo=UTC)

    def add_score(
        run_name: str, n_features: int, set_name: str, target, probability
    ) -> None:
        scored_at = midnight + rng.choice([-1, 0, 1, 10**11]) * timedelta(
            microseconds=1
        )
        group_key = {
            "run_name": run_name,
            "n_features": n_features,
            "set_name": set_name,
        }
        rows.append(
            {
                **group_key,
                "target": target,
                "probability": probability,
                "scored_at": scored_at,
            }
        )

    for run_name, n_rows in (
        ("large", 400),
        ("Large ", 30),
        ("", 30),
        ('a/b="c"%20', 30),
    ):
        for n_features in (3, 8):
            for _ in range(n_rows):
                probability = rng.choice([rng.random(), round(rng.random(), 1)])
                target = int(rng.random() < probability)
                add_score(
                    run_name,
                    n_features,
                    rng.choice(["train", "train", "test"]),
                    target,
                    probability,
                )
    for target, probability in (
        (None, 0.9),
        (2, 0.9),
        (1, None),
        (1, NAN),
        (0, 1.5),
        (0, -0.1),
    ):
        add_score("large", 3, "test", target, probability)
        add_score("nothing valid", 3, "test", target, probability)
    for set_name, target in (
        ("train", 1),
        ("test", 0),
        ("Test", 1),
        ("", 0),
        (" a,\nb", 1),
    ):
        for probability in (0.0, -0.0, 0.5, 1.0):
            add_score("one class", 1, set_name, target, probability)
    add_score("train only", 2, "train", 0, 0.2)
    return make_arrow_table(rows, SCORES_SCHEMA)


def _make_launches() -> pa.Table:
    rng = random.Random(8)
    choices = {
        "job_kind": (["rfe", "rfe", "sfs"], ["RFE", "", None]),
        "input_name": (["db.mart"], ["", " ", None]),
        "output_name": (["db.out"], ["DB.Mart", "", None]),
        "input_features": ([5, 8, 11, 60, 200], [None, 0, 1]),
        "input_rows": ([1000], [None, 5]),
        "num_features": ([None, 1, 3, 4, 5], [0, -1, 500]),
        "step": ([None, "0.1", "0.2", "0.5", "0.01", "0", "1"], ["-0.01", "1.01"]),
        "num_trees": ([None, 1, 300], [0]),
        "max_depth": ([None, 0, 30], [-1, 31]),
        "max_bins": ([None, 2], [1]),
        "min_instances_per_node": ([None, 1], [0]),
        "subsample": ([10, 1000], [None, 0, 1001]),
    }
    rows = []
    for run_id in range(300):
        row = {
            name: rng.choice(valid_and_invalid[rng.random() < 0.05])
            for name, valid_and_invalid in choices.items()
        }
        rows.append(
            {**row, "run_id": run_id, "step": row["step"] and Decimal(row["step"])}
        )
    return make_arrow_table(rows, LAUNCHES_SCHEMA)


def _make_importance_log() -> pa.Table:
    rng, rows = random.Random(9), []
    for run_id in [*range(60), 10_000]:
        features = list(EDGE_CASE_STRINGS)
        for iteration in sorted(rng.sample(range(7), rng.randint(1, 4))):
            for feature in features:
                importance = rng.choice(
                    [0.0, 0.1, *[rng.random()] * 6, None, NAN, math.inf]
                )
                fit_key = {"run_id": run_id, "iteration": iteration}
                rows.append({**fit_key, "feature": feature, "importance": importance})
            features = rng.sample(features, len(features) - 2)
    schema = "run_id bigint, iteration int, feature string, importance double"
    return make_arrow_table(rows + rng.choices(rows, k=100), schema)


def _make_fold_scores() -> pa.Table:
    rng, rows = random.Random(10), []
    for run_id in range(15):
        for round_no in range(1, rng.randint(2, 5)):
            for feature in EDGE_CASE_STRINGS[round_no:]:
                scores = rng.choice(
                    [[0.0] * 5, [0.1, 0.2, 0.3, 0.4, 0.7], [rng.random()] * 5]
                )
                for fold, f1 in enumerate([0.9, *rng.sample(scores, 5), 0.9]):
                    f1 = rng.choice([f1] * 40 + [None, NAN])
                    candidate_key = {
                        "run_id": run_id,
                        "round_no": round_no,
                        "feature": feature,
                    }
                    rows += [{**candidate_key, "fold": fold, "f1": f1}] * rng.choice(
                        [0, 2, *[1] * 30]
                    )
    return make_arrow_table(
        rows, "run_id bigint, round_no int, feature string, fold int, f1 double"
    )
