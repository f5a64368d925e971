"""Prediction and persistence for fitted classifiers."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from posewright.functions.sql import text
from posewright.models.ensemble import (
    VOTES_QUERY,
    PREDICTED_LABEL_QUERY,
    Ensemble,
    Question,
    load_ensemble,
)
from posewright.models.forest import RandomForest
from posewright.models.inputs import TrainingSets, model_input_expr, label_id_expr
from posewright.models.learner import Learner
from posewright.models.machines import Machines
from posewright.models.svm import KernelSvm
from posewright.operators.samples import assemble_features, filter_labelled
from posewright.runtime import storage
from posewright.runtime.shaping import Lookup

LEARNER_TYPES = {
    learner_cls.__name__: learner_cls for learner_cls in (KernelSvm, RandomForest)
}
MARGINS_QUERY = Question(
    "margins", "array<double>", Machines.margins, inputs=("x", "own_labels")
)


@dataclass(frozen=True)
class FittedModels:
    """Learners and their fitted models. ``features`` lists the inputs in order, if the training table named them."""

    learners: tuple[Learner, ...]
    models: tuple[Ensemble, ...]
    features: tuple[str, ...]
    sets: TrainingSets

    def predict(self, samples: DataFrame) -> DataFrame:
        """Return one row per sample and model, with ``model`` and ``predicted`` in place of the features.

        Samples must have a ``features`` array or the named feature columns. Unless a model is too large to broadcast,
        they are scored without a shuffle, in one pass for all groups.
        Samples whose group had no training rows have no model and are dropped.
        """
        predictions = self.predict_side_by_side(samples)
        return predictions.selectExpr(
            "* EXCEPT (classes)", "explode_outer(classes) AS (model, predicted)"
        )

    def predict_side_by_side(self, samples: DataFrame) -> DataFrame:
        """Return one row per sample, with ``classes`` (model name to predicted label) in place of the features."""
        df, map_entries = self._rows_to_score(samples), []
        for learner, model in zip(self.learners, self.models):
            # Drop the wide columns once the last model's input has been computed.
            projection = (
                "* EXCEPT (features, fills, scales)"
                if learner is self.learners[-1]
                else "*"
            )
            df = model.answer(
                df.selectExpr(projection, model_input_expr(df.sparkSession, learner)),
                PREDICTED_LABEL_QUERY,
            )
            df = df.withColumnRenamed("label_id", f"label_id{len(map_entries)}")
            map_entries.append(
                f"{text(learner.name)}, labels[label_id{len(map_entries)}]"
            )
        return df.selectExpr("sample.*", f"map({', '.join(map_entries)}) AS classes")

    def label_support(self, samples: DataFrame) -> DataFrame:
        """Return the ``predict`` output for labelled samples, plus ``support``, the true label's share of the votes.

        For a forest, this is the label's probability. A label not seen in training has zero support.
        """

        def compute_support(learner: Learner, model: Ensemble) -> DataFrame:
            return model.answer(
                self.inputs(filter_labelled(samples), learner), VOTES_QUERY
            ).selectExpr(
                "sample.*",
                f"{text(learner.name)} AS model",
                "labels[int(array_position(votes, array_max(votes))) - 1] AS predicted",
                "coalesce(try_divide(get(votes, own_label), aggregate(votes, 0D, (a, b) -> a + b)), 0) AS support",
            )

        return reduce(DataFrame.union, map(compute_support, self.learners, self.models))

    def pair_margins(self, samples: DataFrame) -> DataFrame:
        """Return each labelled sample's SVM margin for every class pair with its label; positive for ``label_a``."""
        ((svm, model),) = (
            pair
            for pair in zip(self.learners, self.models)
            if pair[0].voter is Machines
        )
        df = self.inputs(filter_labelled(samples), svm).where("own_label >= 0")
        margins = model.answer(
            df.selectExpr("*", "array(own_label) AS own_labels"), MARGINS_QUERY
        )
        pairs_df = margins.selectExpr(
            "*", "posexplode_outer(margins) AS (rival, margin)"
        ).where("rival != own_label")
        return pairs_df.selectExpr(
            "labels[least(own_label, rival)] AS label_a",
            "labels[greatest(own_label, rival)] AS label_b",
            "sample.*",
            "margin",
        )

    def describe(self) -> DataFrame:
        """Return each model's training size, feature count, class count and whether its inputs are scaled."""
        structs = ", ".join(
            f"struct({text(learner.name)} AS model, {learner.scaled} AS scaled)"
            for learner in self.learners
        )
        return self.sets.parameters.table.selectExpr(
            "*", f"inline(array({structs}))"
        ).selectExpr(
            *(["set_id"] if self.sets.by else []),
            "model",
            "train_rows AS train_size",
            "feature_count",
            "size(labels) AS class_count",
            "scaled",
        )

    def named(self, name: str) -> tuple[Learner, Ensemble]:
        return {
            learner.name: (learner, model)
            for learner, model in zip(self.learners, self.models)
        }[name]

    def inputs(self, samples: DataFrame, learner: Learner) -> DataFrame:
        """Return each ``sample`` with its model input ``x`` and ``own_label``, its index in ``labels`` or -1."""
        label_expr = f"{label_id_expr('sample.label')} AS own_label"
        input_expr = model_input_expr(samples.sparkSession, learner)
        return self._rows_to_score(samples).selectExpr(
            "set_id", "sample", "labels", label_expr, input_expr
        )

    def release(self) -> None:
        """Free the models' memory on all nodes. Predictions must be materialized or collected first."""
        for model in self.models:
            model.release()

    def only(self, new_names: Mapping[str, str]) -> FittedModels:
        """Select the models whose names are keys of ``new_names`` and rename them to the mapped values."""
        selected = [
            (learner, model)
            for learner, model in zip(self.learners, self.models)
            if learner.name in new_names
        ]
        learners = tuple(
            replace(learner, name=new_names[learner.name]) for learner, _ in selected
        )
        return replace(
            self, learners=learners, models=tuple(model for _, model in selected)
        )

    def save(self, path: str) -> None:
        """Save the models, preprocessing, feature order and label names as a new version. ``load`` reads the latest."""
        parameters = self.sets.parameters
        spark = parameters.table.sparkSession
        version_path = (
            f"{path}/version={storage.next_partition_number(spark, path, 'version')}"
        )
        parameters.table.write.parquet(f"{version_path}/sets")
        for i, model in enumerate(self.models):
            model.save(f"{version_path}/model={i}")
        manifest = {
            "learners": [
                {"type": type(learner).__name__, "settings": asdict(learner)}
                for learner in self.learners
            ],
            "by": self.sets.by,
            "features": self.features,
            "sets": {
                "schema": parameters.table.schema.jsonValue(),
                "size_bytes": parameters.size_bytes,
            },
        }
        storage.write_new_file(
            spark,
            f"{version_path}/manifest.json",
            json.dumps(manifest, indent=1).encode(),
        )
        storage.write_new_file(spark, f"{version_path}/_SUCCESS", b"\n")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return _latest_version_path(spark, path) is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModels:
        version_path = _latest_version_path(spark, path)
        if version_path is None:
            raise FileNotFoundError(f"No models have been saved at {path}")
        manifest = json.loads(storage.read_file(spark, f"{version_path}/manifest.json"))
        reader = spark.read.schema(StructType.fromJson(manifest["sets"]["schema"]))
        table = reader.parquet(storage.literal_path(f"{version_path}/sets"))
        parameters = Lookup(
            table, ["set_id"], manifest["sets"]["size_bytes"], "train_rows"
        )
        sets = TrainingSets(tuple(manifest["by"]), parameters)
        learners = tuple(
            LEARNER_TYPES[learner["type"]](**learner["settings"])
            for learner in manifest["learners"]
        )
        models = tuple(
            load_ensemble(spark, f"{version_path}/model={i}", learner.voter)
            for i, learner in enumerate(learners)
        )
        return cls(learners, models, tuple(manifest["features"]), sets)

    def _rows_to_score(self, samples: DataFrame) -> DataFrame:
        if self.features and (
            "features" not in samples.columns or "features" in self.features
        ):
            samples = assemble_features(samples, self.features)
        return self.sets.rows_to_score(samples)


def _latest_version_path(spark: SparkSession, path: str) -> str | None:
    versions = [
        int(re.search(r"\d+", marker)[0])
        for marker in storage.find(spark, path, "version=*/_SUCCESS")
    ]
    return f"{path}/version={max(versions)}" if versions else None
