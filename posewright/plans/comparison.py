"""Model comparison: split, cross-validate, fit on train, evaluate on validation and test, and summarise.

The split table is materialised once. Each model's six fits (five folds plus the final fit) select
their rows from it. Fits run concurrently as far as cores and memory allow, and each model is released
as soon as its confusion counts are materialised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posewright.functions.sql import over, quote, text, string_literals
from posewright.models.forest import RandomForest
from posewright.models.learner import Learner
from posewright.models.training import LEARNERS, fit_and_apply, predict_within_groups
from posewright.operators import metrics
from posewright.operators.profiles import class_distribution
from posewright.operators.samples import project_features_expr
from posewright.operators.splits import FOLDS, SplitDesign, SplitPlan
from posewright.plans.reporting import write_reports
from posewright.runtime.concurrency import together
from posewright.runtime.storage import materialize
from posewright.sources.csv_output import write_csv
from posewright.sources.feature_csv import TrainingData, read_training_data

DESIGN = SplitDesign(folds=FOLDS)

# A fit is identified by its held-out fold. The final fit uses all folds and is evaluated on validation and test.
FINAL_FIT = -1


@dataclass(frozen=True)
class Comparison:
    """Confusion counts grouped by the ``by`` columns, ``model``, ``split`` and ``fold``, with derived reports."""

    counts: DataFrame
    by: Sequence[str] = ()

    def summary(self) -> DataFrame:
        return metrics.model_summary(self.counts, self.by)

    def fold_scores(self) -> DataFrame:
        """Return each fold's accuracy and macro-F1, with its training and evaluation row counts."""
        model_keys = [*self.by, "model"]
        return metrics.scores(
            self.counts.where("split = 'cv'"), [*model_keys, "fold"]
        ).selectExpr(
            *map(quote, model_keys),
            "fold",
            f"sum(sample_count) {over(model_keys)} - sample_count AS fit_rows",
            "sample_count AS scored_rows",
            "accuracy",
            "f1_macro",
        )

    def class_report(self) -> DataFrame:
        """Return per-class precision, recall, F1 and support for the validation and test splits."""
        return metrics.classification_report(
            self.counts.where("split != 'cv'"), [*self.by, "model", "split"]
        )

    def scored_matrices(self, labels: Sequence) -> DataFrame:
        """Return dense validation and test confusion matrices over ``labels``, with accuracy and macro-F1."""
        group_keys = [*self.by, "model", "split"]
        held_out = self.counts.where("split != 'cv'")
        exploded_labels = F.explode(F.lit(list(labels)))
        grid = metrics.scores(held_out, group_keys).selectExpr(
            *map(quote, group_keys), "accuracy", "f1_macro"
        )
        grid = grid.withColumn("actual", exploded_labels).withColumn(
            "predicted", exploded_labels
        )
        join_keys = [*group_keys, "actual", "predicted"]
        return grid.join(held_out, join_keys, "left").selectExpr(
            *map(quote, join_keys),
            "coalesce(sample_count, 0) AS sample_count",
            "accuracy",
            "f1_macro",
        )

    def held_out_reports(self) -> dict[str, DataFrame]:
        """Return each model's confusion matrices and classification reports for the validation and test splits."""
        group_keys = [*self.by, "model", "split"]
        matrices = metrics.confusion_matrix(
            self.counts.where("split != 'cv'"), group_keys
        )
        return {
            "confusion_matrices": matrices.orderBy(*group_keys, "actual", "predicted"),
            "class_reports": self.class_report().orderBy(
                *group_keys, F.expr("row_type != 'class'"), "label"
            ),
        }

    def reports(self) -> dict[str, DataFrame]:
        """Return split sizes, fold scores, ``held_out_reports`` and the summary ranked by validation accuracy."""
        return {
            "split_sizes": self.summary()
            .select(*self.by, "train_size", "valid_size", "test_size")
            .distinct(),
            "fold_scores": self.fold_scores().orderBy(*self.by, "model", "fold"),
            **self.held_out_reports(),
            "ranking": metrics.rank_models(self.summary(), self.by).orderBy(
                *self.by, "model_rank"
            ),
        }


@dataclass(frozen=True)
class TrainingRun:
    """A training job's input data, comparison results, and a DataFrame backed by its summary CSV."""

    data: TrainingData
    comparison: Comparison
    summary: DataFrame


def assign(
    samples: DataFrame, id_column: str, design: SplitDesign = DESIGN
) -> DataFrame:
    """Split the labelled samples and materialise the result for reuse across fits."""
    return materialize(SplitPlan(samples, id_column, design).check().assign_evenly())


def score_fits(
    assigned: DataFrame,
    id_column: str,
    fit_ids: Sequence[int],
    learners: Sequence[Learner] = LEARNERS,
    by: Sequence[str] = (),
) -> Comparison:
    """Run the given fits for every learner, including preprocessing, and evaluate each on its held-out rows."""
    train_df, eval_df = train_and_eval_views(assigned, id_column, fit_ids, by)
    counts = fit_and_apply(
        train_df,
        learners,
        [*by, "held_out"],
        lambda models: _count(models.predict(eval_df), by),
    )
    return Comparison(materialize(counts.hint("rebalance")), by)


def all_fits(design: SplitDesign) -> list[int]:
    return [*range(design.folds or 0), FINAL_FIT]


def write_summary(summary: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write a summary with its models in declared order, not by score, and read it back."""
    return write_csv(metrics.sort_by_model_order(summary, by).drop("position"), path)


def compare_models(
    samples: DataFrame,
    id_column: str,
    learners: Sequence[Learner] = LEARNERS,
    design: SplitDesign = DESIGN,
) -> Comparison:
    """Compare learners on the given samples using identical splits and folds."""
    return score_fits(
        assign(samples, id_column, design), id_column, all_fits(design), learners
    )


def train_and_compare(
    spark: SparkSession,
    csv_path: str,
    summary_path: str,
    learners: Sequence[Learner] = LEARNERS,
    design: SplitDesign = DESIGN,
) -> TrainingRun:
    """Run the training job: read a feature CSV, compare the models, and write the summary CSV and reports."""
    data = read_training_data(spark, csv_path)
    comparison = compare_models(data.samples, "sample_id", learners, design)
    summary = write_summary(comparison.summary(), summary_path)
    sizes = spark.range(1).selectExpr(
        f"{data.sample_count}L AS sample_count",
        f"{len(data.features)} AS feature_count",
    )
    write_reports(
        summary_path,
        {
            "dataset": sizes,
            "classes": class_distribution(data.samples),
            **comparison.reports(),
        },
    )
    return TrainingRun(data, comparison, summary)


def compare_within_groups(
    samples: DataFrame,
    id_column: str,
    by: Sequence[str],
    learners: Sequence[Learner] = LEARNERS,
    design: SplitDesign = DESIGN,
) -> DataFrame:
    """Summarise a separate model comparison per group. Groups that cannot be split get the status ``too_small``."""
    plan = SplitPlan(samples, id_column, design, by)
    assigned = plan.in_group_order(materialize(plan.assign_evenly(min_classes=2)))
    train_df, eval_df = train_and_eval_views(assigned, id_column, all_fits(design), by)
    predictions = together(
        samples.sparkSession,
        lambda learner: predict_within_groups(
            train_df, eval_df, learner, [*by, "held_out"]
        ),
        learners,
    )
    summary = Comparison(
        materialize(_count(reduce(DataFrame.unionByName, predictions), by)), by
    ).summary()
    expected = plan.groups().selectExpr(
        *map(quote, by),
        f"explode(array({string_literals(learner.name for learner in learners)})) AS model",
        "if(problem IS NULL AND class_count >= 2, 'ok', 'too_small') AS status",
    )
    return expected.join(summary, [*by, "model"], "left")


def compare_feature_groups(
    samples: DataFrame,
    id_column: str,
    features: Sequence[str],
    groups: Mapping[str, Sequence[str]],
    learner: Learner = RandomForest(),
    design: SplitDesign = DESIGN,
) -> DataFrame:
    """Fit the learner on each group of ``features`` using the same split, and evaluate on validation and test."""
    stack_args = ", ".join(
        f"{text(name)}, {project_features_expr(features, subset)}"
        for name, subset in groups.items()
    )
    assigned = assign(samples, id_column, replace(design, folds=None))
    stacked = assigned.selectExpr(
        "* EXCEPT (features)",
        f"stack({len(groups)}, {stack_args}) AS (feature_group, features)",
    )
    summary = score_fits(
        stacked, id_column, [FINAL_FIT], [learner], ["feature_group"]
    ).summary()
    sizes_sql = ", ".join(
        f"{text(name)}, {len(subset)}" for name, subset in groups.items()
    )
    metric_columns = (
        f"{split}_{metric}"
        for split in ("valid", "test")
        for metric in ("accuracy", "f1_macro")
    )
    train_size = assigned.where("split = 'train'").count()
    return summary.selectExpr(
        "feature_group",
        f"map({sizes_sql})[feature_group] AS feature_count",
        f"{train_size}L AS train_size",
        *metric_columns,
    )


def train_and_eval_views(
    assigned: DataFrame, id_column: str, fit_ids: Sequence[int], by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return training and evaluation views of the split table, with each fit identified by ``held_out``."""
    fold_sql = "fold" if "fold" in assigned.columns else "int(NULL) AS fold"
    held_out_sql = f"explode(array({', '.join(map(str, fit_ids))})) AS held_out"
    exploded = assigned.selectExpr(
        *map(quote, [*by, id_column]),
        "label",
        "split",
        fold_sql,
        "features",
        held_out_sql,
    )
    train_df = exploded.where("split = 'train' AND NOT fold <=> held_out")
    return train_df, exploded.where(
        f"if(split = 'train', fold, {FINAL_FIT}) = held_out"
    )


def _count(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    log = predictions.selectExpr(
        "* EXCEPT (split)",
        "if(split = 'train', 'cv', split) AS split",
        "label AS actual",
    )
    return metrics.confusion_counts(log, [*by, "model", "split", "fold"])
