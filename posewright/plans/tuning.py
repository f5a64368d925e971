"""Grid search: fit candidates on train, select each model's best on validation, and evaluate it on test."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.models.fitted import FittedModels
from posewright.models.forest import RandomForest
from posewright.models.learner import Learner
from posewright.models.svm import KernelSvm
from posewright.models.training import fit
from posewright.operators.splits import SplitDesign
from posewright.plans.comparison import assign
from posewright.runtime.concurrency import together

RESULT_SCHEMA = (
    "model string, candidate int, svm_c double, gamma_factor double, max_depth int, "
    "train_accuracy double, valid_accuracy double, chosen boolean, test_accuracy double"
)


@dataclass(frozen=True)
class Grid:
    """Hyperparameter values to search. All other parameters come from ``svm`` and ``forest``."""

    svm_costs: Sequence[float] = (0.1, 1.0, 10.0)
    gamma_factors: Sequence[float] = (0.25, 1.0, 4.0)
    max_depths: Sequence[int] = (5, 10, 30)
    svm: KernelSvm = KernelSvm(max_rounds=60)
    forest: RandomForest = RandomForest()

    def candidates(self) -> dict[str, list[Learner]]:
        """Return each model's candidates in ascending hyperparameter order, named by model and 1-based index."""
        svm_params = product(
            sorted(map(float, self.svm_costs)), sorted(map(float, self.gamma_factors))
        )
        svms = [
            replace(self.svm, cost=cost, gamma_factor=factor)
            for cost, factor in svm_params
        ]
        forests = [
            replace(self.forest, max_depth=depth) for depth in sorted(self.max_depths)
        ]
        return {
            name: [
                replace(learner, name=f"{name} {number}")
                for number, learner in enumerate(learners, 1)
            ]
            for name, learners in ((self.svm.name, svms), (self.forest.name, forests))
            if learners
        }


def tune(
    samples: DataFrame,
    id_column: str,
    models_path: str,
    grid: Grid = Grid(),
    features: Sequence[str] = (),
) -> DataFrame:
    """Return one row of scores per candidate, all on the same split, and save the best models to ``models_path``.

    Selection is by validation accuracy, then lowest candidate number. Only selected models are evaluated on test.
    """
    spark = samples.sparkSession
    split_df = assign(samples, id_column, SplitDesign())
    candidates = grid.candidates()
    learners = [
        learner
        for model_candidates in candidates.values()
        for learner in model_candidates
    ]
    models = fit(split_df.where("split = 'train'"), learners, features=features)
    train_valid_scores = _accuracies(
        models, learners, split_df.where("split != 'test'")
    )
    best_learners = {
        max(
            model_candidates, key=lambda learner: train_valid_scores[learner]["valid"]
        ): name
        for name, model_candidates in candidates.items()
    }
    test_scores = _accuracies(
        models, list(best_learners), split_df.where("split = 'test'")
    )
    models.only({learner.name: name for learner, name in best_learners.items()}).save(
        models_path
    )
    models.release()

    rows = []
    for name, model_candidates in candidates.items():
        for number, learner in enumerate(model_candidates, 1):
            params = (
                getattr(learner, param, None)
                for param in ("cost", "gamma_factor", "max_depth")
            )
            scores = (
                train_valid_scores[learner]["train"],
                train_valid_scores[learner]["valid"],
            )
            rows.append(
                (
                    name,
                    number,
                    *params,
                    *scores,
                    learner in best_learners,
                    test_scores.get(learner, {}).get("test"),
                )
            )
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def _accuracies(
    models: FittedModels, learners: Sequence[Learner], samples: DataFrame
) -> dict[Learner, dict[str, float]]:
    def score_by_split(learner: Learner) -> dict[str, float]:
        predictions = models.only({learner.name: learner.name}).predict(samples)
        return dict(
            predictions.groupBy("split")
            .agg(F.expr("avg(int(predicted = label))"))
            .collect()
        )

    return dict(zip(learners, together(samples.sparkSession, score_by_split, learners)))
