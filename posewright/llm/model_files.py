"""Saves and loads a trained model as a single file, so later corpora are scored consistently.

Loading a model does not execute code from the file.
"""

from __future__ import annotations

import io
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from posewright.llm.char_tagger import CharTagger
from posewright.llm.language_id import LanguageModel
from posewright.llm.quality import QualityModel
from posewright.llm.toxicity import ToxicityModel
from posewright.llm.word_crf import WordCrf
from posewright.runtime import storage

Model = LanguageModel | CharTagger | ToxicityModel | QualityModel


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write ``model`` to a new file at any path accessible to Spark."""
    header = {"type": type(model).__name__}
    match model:
        case LanguageModel(names, arrays):
            header["names"] = names
        case CharTagger(names, arrays, alphabet):
            header |= {"names": names, "alphabet": alphabet}
        case ToxicityModel(WordCrf(features, weights), document_weights):
            header["names"], arrays = features.to_pylist(), weights | {
                "document": document_weights
            }
        case QualityModel(log_priors, means, factors):
            arrays = {"log_priors": log_priors, "means": means, "factors": factors}
        case _:
            raise TypeError(f"A {type(model).__name__} cannot be saved.")
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, header=np.frombuffer(json.dumps(header).encode(), np.uint8), **arrays
    )
    storage.write_new_file(spark, path, buffer.getvalue())


def load_model(spark: SparkSession, path: str) -> Model:
    weights = dict(np.load(io.BytesIO(storage.read_file(spark, path))))
    header = json.loads(weights.pop("header").tobytes())
    match header["type"]:
        case LanguageModel.__name__:
            return LanguageModel(tuple(header["names"]), weights)
        case CharTagger.__name__:
            return CharTagger(tuple(header["names"]), weights, header["alphabet"])
        case ToxicityModel.__name__:
            document_weights = weights.pop("document")
            return ToxicityModel(
                WordCrf(pa.array(header["names"], pa.string()), weights),
                document_weights,
            )
        case QualityModel.__name__:
            return QualityModel(**weights)
    raise ValueError(f"{path} holds a model of the unknown type {header['type']}.")
