"""Decisions and reports derived from backward elimination and forward selection run logs."""

from pyspark.sql import DataFrame, SparkSession

from featuresieve.operators import candidates, importances, launches
from featuresieve.queries.common import read_table
from featuresieve.queries.validation import RUN_SETTINGS_CHECK_SQL
from featuresieve.settings import EliminationSettings
from featuresieve.sources.reports import write_csv
from featuresieve.sources.workspace import checkpoint, make_unique_path


def _read_ranked_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return importances.ranked_fits(read_table(spark, data_dir, "importance_log"))


def _read_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates.mean_scores(read_table(spark, data_dir, "fold_scores"))


_RANKED_SQL = """(
    SELECT *, count(*) OVER (PARTITION BY run_id, iteration) AS n,
           row_number() OVER (PARTITION BY run_id, iteration ORDER BY importance, feature) - 1 AS i,
           list_sort(list(importance) OVER (PARTITION BY run_id, iteration)) AS ascending
    FROM (SELECT DISTINCT * FROM importance_log WHERE isfinite(importance)))"""


def importance_quantile_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged fit's importance threshold and dropped features at the default step."""
    return importances.quantile_cut(
        _read_ranked_fits(spark, data_dir), EliminationSettings.step
    )


IMPORTANCE_QUANTILE_CUT_SQL = f"""
WITH cut AS (
    SELECT *, ascending[(n - 1) // 5 + 1] AS below, ascending[(n + 3) // 5 + 1] AS above
    FROM {_RANKED_SQL})
SELECT run_id, iteration, n::INT AS n_features,
       below + (n - 1) % 5 / 5 * (above - below) AS threshold,
       list(feature ORDER BY feature) FILTER (importance <= below) AS worst,
       (count(*) FILTER (importance > below))::INT AS n_kept
FROM cut GROUP BY run_id, iteration, n, below, above
"""


def importance_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ``num_features`` features of each logged fit, in output table order."""
    runs_df = read_table(spark, data_dir, "selection_runs").select(
        "run_id", "num_features"
    )
    fits_df = _read_ranked_fits(spark, data_dir).join(runs_df, "run_id", "left")
    return importances.top_features(launches.with_defaults(fits_df))


IMPORTANCE_TOP_K_SQL = f"""
SELECT run_id, iteration, feature, importance,
       (i - greatest(n - coalesce(num_features, 1), 0))::INT AS slot
FROM {_RANKED_SQL} LEFT JOIN selection_runs USING (run_id) WHERE i >= n - coalesce(num_features, 1)
"""


def next_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine from each elimination run's last logged fit whether to stop or what to fit next."""
    runs_df = read_table(spark, data_dir, "selection_runs").select(
        "run_id", "num_features", "step"
    )
    last_fits_df = importances.last_fits(_read_ranked_fits(spark, data_dir))
    return importances.next_features(
        last_fits_df.join(launches.filter_valid_elimination_settings(runs_df), "run_id")
    )


_VALID_RUNS_SQL = """(
    SELECT run_id, job_kind, input_features, coalesce(num_features, 1) AS k,
           coalesce(step, 0.20) AS share
    FROM selection_runs WHERE k >= 1 AND share BETWEEN 0 AND 1)"""
_ACTION_SQL = """CASE WHEN n < k THEN 'too_few' WHEN n = k THEN 'stop'
                      WHEN n * (1 - share) > k THEN 'quantile' ELSE 'top_k' END"""

NEXT_FEATURE_SET_SQL = f"""
WITH last_fit AS (
    SELECT *, {_ACTION_SQL} AS action FROM {_RANKED_SQL} JOIN {_VALID_RUNS_SQL} USING (run_id)
    QUALIFY iteration = max(iteration) OVER (PARTITION BY run_id))
SELECT run_id, iteration, n::INT AS n_features, action, list(feature ORDER BY i) AS features
FROM last_fit
WHERE i >= n - k OR action = 'quantile' AND importance > ascending[floor(share * (n - 1))::INT + 1]
GROUP BY ALL
"""


def elimination_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fits each backward elimination run requires, without training any models."""
    return launches.elimination_schedules(read_table(spark, data_dir, "selection_runs"))


ELIMINATION_SCHEDULE_SQL = f"""
WITH RECURSIVE fits AS (
    SELECT run_id, k, share, 0 AS iteration, input_features AS n
    FROM {_VALID_RUNS_SQL} WHERE job_kind = 'rfe' AND input_features >= k
    UNION ALL
    SELECT run_id, k, share, iteration + 1,
           if(n * (1 - share) > k, n - 1 - floor(share * (n - 1)), k)::INT
    FROM fits WHERE n > k)
SELECT run_id, iteration, n AS n_features, {_ACTION_SQL} AS action FROM fits
"""


def launch_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of each valid RFE or SFS run as the number of forests and trees to fit."""
    return launches.launch_costs(read_table(spark, data_dir, "selection_runs"))


LAUNCH_COSTS_SQL = f"""
WITH sound AS (
    SELECT run_id, job_kind, input_features, checked.num_features, checked.num_trees
    FROM ({RUN_SETTINGS_CHECK_SQL}) checked JOIN selection_runs USING (run_id)
    WHERE verdict = 'ok' AND input_features IS NOT NULL),
forests AS (
    SELECT run_id, job_kind, num_trees, count(*) AS n_forests
    FROM sound JOIN ({ELIMINATION_SCHEDULE_SQL}) USING (run_id) GROUP BY ALL
    UNION ALL
    SELECT run_id, job_kind, 100, sum(5 * (input_features - n_chosen))::BIGINT
    FROM (SELECT *, unnest(range(num_features)) AS n_chosen FROM sound WHERE job_kind = 'sfs')
    GROUP BY run_id, job_kind)
SELECT run_id, job_kind, n_forests, n_forests * num_trees AS n_trees FROM forests
"""


def importance_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's importance across a run's fits, and write the history as a wide CSV."""
    history_df = checkpoint(
        importances.histories(read_table(spark, data_dir, "importance_log"))
    )
    write_csv(
        importances.wide_history(history_df),
        make_unique_path(spark, "importance-history"),
    )
    return history_df.select("run_id", "feature", "importances")


IMPORTANCE_HISTORY_REPORT_SQL = f"""
WITH log AS {_RANKED_SQL}
SELECT run_id, feature, list(importance ORDER BY iteration) AS importances
FROM (SELECT DISTINCT run_id, feature FROM log)
JOIN (SELECT DISTINCT run_id, iteration FROM log) USING (run_id)
LEFT JOIN log USING (run_id, feature, iteration) GROUP BY ALL
"""


def elimination_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features of each backward elimination run by the last iteration they appear in."""
    return importances.survival_ranking(read_table(spark, data_dir, "importance_log"))


ELIMINATION_RANKING_SQL = f"""
SELECT *, last_iteration = max(last_iteration) OVER (PARTITION BY run_id) AS survivor,
       (row_number() OVER (PARTITION BY run_id
            ORDER BY last_iteration DESC, last_importance DESC, feature DESC))::INT AS place
FROM (SELECT run_id, feature, count(*)::INT AS n_fits, max(iteration) AS last_iteration,
             arg_max(importance, iteration) AS last_importance
      FROM {_RANKED_SQL} GROUP BY ALL)
"""


def candidate_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged candidate's mean F1, which is null if any fold failed or is missing."""
    return _read_candidate_scores(spark, data_dir).drop("n_logged")


_CANDIDATES_SQL = """(
    SELECT run_id, round_no, feature, count(*) AS n_logged, count(score)::INT AS n_scored,
           if(n_scored = 5, sum(score ORDER BY fold) / 5, NULL) AS mean_f1,
           min(score) AS min_f1, max(score) AS max_f1
    FROM (SELECT DISTINCT *, if(isfinite(f1), f1, NULL) AS score FROM fold_scores)
    WHERE fold BETWEEN 1 AND 5 GROUP BY run_id, round_no, feature)"""

CANDIDATE_MEAN_SCORES_SQL = f"SELECT * EXCLUDE n_logged FROM {_CANDIDATES_SQL}"


def selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forward selection round's best candidate, and write a CSV in selection order."""
    selected_df = checkpoint(
        candidates.winners(_read_candidate_scores(spark, data_dir))
    )
    report_df = selected_df.drop("n_candidates").repartition("run_id")
    write_csv(
        report_df.sortWithinPartitions("run_id", "round_no"),
        make_unique_path(spark, "selections"),
    )
    return selected_df


SELECTION_REPORT_SQL = f"""
SELECT run_id, round_no, feature, mean_f1 AS f1,
       (count(*) OVER (PARTITION BY run_id, round_no))::INT AS n_candidates
FROM {_CANDIDATES_SQL} WHERE n_scored = 5
QUALIFY row_number() OVER (PARTITION BY run_id, round_no ORDER BY round(f1, 9) DESC, feature) = 1
"""


def best_selection_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each forward selection run's best feature count and compare it with the last round."""
    return candidates.best_stops(
        candidates.winners(_read_candidate_scores(spark, data_dir))
    )


BEST_SELECTION_SIZE_SQL = f"""
SELECT run_id, first(round_no ORDER BY round(f1, 9) DESC, round_no) AS best_round,
       first(f1 ORDER BY round(f1, 9) DESC, round_no) AS best_f1,
       max(round_no) AS last_round, last(f1 ORDER BY round_no) AS last_f1
FROM ({SELECTION_REPORT_SQL}) GROUP BY run_id
"""


def useless_candidate_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidates that zero-F1 pruning would drop, the fits saved and their best later F1."""
    return candidates.pruning_effects(_read_candidate_scores(spark, data_dir))


USELESS_CANDIDATE_PRUNING_SQL = f"""
WITH scores AS {_CANDIDATES_SQL},
useless AS (
    SELECT run_id, feature, min(round_no) AS pruned_round FROM scores
    WHERE n_scored = 5 AND min_f1 = 0 AND max_f1 = 0 GROUP BY ALL)
SELECT u.*, coalesce(sum(n_logged), 0)::BIGINT AS fits_saved, max(mean_f1) AS best_later_f1
FROM useless u LEFT JOIN scores s
    ON s.run_id = u.run_id AND s.feature = u.feature AND round_no > pruned_round
GROUP BY ALL
"""
