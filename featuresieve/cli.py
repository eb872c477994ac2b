"""Command-line interface: ``featuresieve backward ...`` and ``featuresieve forward ...``.

Cluster settings, such as the master, memory and ``spark.checkpoint.dir``, are configured through
``spark-submit``. Omitted options fall back to the defaults of their settings class.
"""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from decimal import Decimal

from pyspark.sql import SparkSession

from featuresieve.errors import SelectionError
from featuresieve.layout import LabelKind, Layout
from featuresieve.plans.elimination import Elimination, run_elimination
from featuresieve.plans.forward import ForwardSelection, run_forward_selection
from featuresieve.settings import (
    CrossValidationSettings,
    EliminationSettings,
    ForestSettings,
    ForwardSettings,
    ScorerKind,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a feature selection job and print the selected features, one per line.

    Logs go to stderr, followed by the full path of each report.
    """
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    given = {name: value for name, value in options.items() if value is not None}
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = given["job"](given)
    except SelectionError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    print(*result.selected, sep="\n")
    for kind, path in result.reports.items():
        print(f"{kind}: {path}", file=sys.stderr)


def _run_backward_elimination(given: dict) -> Elimination:
    settings = _build_settings(
        EliminationSettings, given, forest=_build_settings(ForestSettings, given)
    )
    layout = _build_settings(Layout, given)
    paths = {
        name: given.get(name) for name in ("model_path", "report_dir", "state_dir")
    }
    tables = given["input"], given["output"]
    return run_elimination(_get_spark_session(), *tables, settings, layout, **paths)


def _forward(given: dict) -> ForwardSelection:
    settings = _build_settings(
        ForwardSettings,
        given,
        validation=_build_settings(CrossValidationSettings, given),
    )
    layout = _build_settings(Layout, given)
    paths = {name: given.get(name) for name in ("report_dir", "state_dir")}
    return run_forward_selection(
        _get_spark_session(), given["input"], settings, layout, **paths
    )


def _build_settings(settings_class: type, given: dict, **nested_settings):
    """Instantiate ``settings_class`` from the options that match its field names."""
    kwargs = {
        field.name: given[field.name]
        for field in fields(settings_class)
        if field.name in given
    }
    return settings_class(**kwargs, **nested_settings)


def _get_spark_session() -> SparkSession:
    """Get or create a session that reads Hive table directories recursively."""
    recursive_key = "spark.hadoop.mapreduce.input.fileinputformat.input.dir.recursive"
    return (
        SparkSession.builder.appName("featuresieve")
        .config(recursive_key, "true")
        .getOrCreate()
    )


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _parse_floats(text: str) -> tuple[float, ...]:
    return tuple(map(float, text.split(",")))


def _parse_fraction(text: str) -> Decimal:
    return Decimal(str(float(text)))


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_arg = common_parser.add_argument
    add_arg("--num-features", type=int, help="how many features to keep (1)")
    add_arg(
        "--keys",
        type=_parse_names,
        help="comma-separated key columns (epk_id,report_dt)",
    )
    add_arg("--label", help="the label column (target)")
    add_arg(
        "--seed", type=int, help="decides the split, the sample and the forests (42)"
    )
    add_arg("--min-instances-per-node", type=int, help="fewest rows in a leaf (5)")
    add_arg(
        "--report-dir",
        help="where the CSV reports go (featuresieve/reports in the warehouse)",
    )
    add_arg("--state-dir", help="keep progress here, and resume from it")

    parser = argparse.ArgumentParser(
        prog="featuresieve", description="Select features on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    backward = subparsers.add_parser(
        "backward", parents=[common_parser], help="drop the least important"
    )
    backward.set_defaults(job=_run_backward_elimination)
    add_arg = backward.add_argument
    add_arg("--input", required=True, help="catalog table of key, label and features")
    add_arg(
        "--output", required=True, help="catalog table to replace with the selection"
    )
    add_arg("--model-path", help="save the last model below this folder")
    add_arg(
        "--step",
        type=_parse_fraction,
        help="share of the features to drop after each fit (0.2)",
    )
    add_arg("--num-trees", type=int, help="trees per forest (200)")
    add_arg("--max-depth", type=int, help="levels per tree (7)")
    add_arg(
        "--max-bins",
        type=int,
        help="bins per feature, which also limits categories (128)",
    )
    add_arg("--label-kind", type=LabelKind, choices=list(LabelKind), help="(binary)")
    add_arg(
        "--bucket-edges",
        type=_parse_floats,
        help="strata of a continuous label (its deciles)",
    )
    add_arg("--skip-unusable", action="store_true", help="set unusable features aside")

    forward = subparsers.add_parser(
        "forward", parents=[common_parser], help="add the best candidate"
    )
    forward.set_defaults(job=_forward)
    add_arg = forward.add_argument
    add_arg("--input", required=True, help="Parquet path of key, label and candidates")
    add_arg(
        "--subsample", required=True, type=int, help="rows to select on; all, if fewer"
    )
    add_arg("--num-trees", type=int, help="trees per forest (100)")
    add_arg("--max-bins", type=int, help="bins per feature (32)")
    add_arg("--parallelism", type=int, help="forests that are fitted at a time (8)")
    add_arg("--num-folds", type=int, help="cross-validation folds (5)")
    add_arg(
        "--prune", action="store_true", help="never retry a candidate that scored 0"
    )
    add_arg("--scorer", type=ScorerKind, choices=list(ScorerKind), help="(forest)")
    return parser
