"""A detector backed by a pretrained pose landmark network.

Requires the optional ``mediapipe`` package on the executors and a ``.task`` model file.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from posewright.operators.detection import DetectorFactory, DetectorOptions


def create_detector_factory(spark: SparkSession, model_path: str) -> DetectorFactory:
    """Distribute the model file (a path or URL) to each executor once and return a factory that loads it."""
    spark.sparkContext.addFile(model_path)
    return partial(NetworkDetector, model_path.rsplit("/", 1)[-1])


class NetworkDetector:
    def __init__(self, model_name: str, options: DetectorOptions):
        if not options.still_images:
            raise ValueError(
                "Images reach a task in no particular order, so poses cannot be tracked between them."
            )
        try:
            import mediapipe
        except ImportError as error:
            raise ImportError(
                "The pose network needs the mediapipe package on every executor."
            ) from error

        tasks = mediapipe.tasks
        settings = tasks.vision.PoseLandmarkerOptions(
            tasks.BaseOptions(SparkFiles.get(model_name))
        )
        settings.num_poses = options.max_poses
        settings.min_pose_detection_confidence = options.min_detection_confidence
        settings.min_pose_presence_confidence = options.min_presence_confidence
        settings.min_tracking_confidence = options.min_tracking_confidence
        self._network = tasks.vision.PoseLandmarker.create_from_options(settings)
        self._wrap = partial(mediapipe.Image, mediapipe.ImageFormat.SRGB)

    def detect(self, rgb: np.ndarray) -> list[list[tuple]]:
        poses = self._network.detect(self._wrap(rgb)).pose_landmarks
        return [
            [(point.x, point.y, point.z, point.visibility) for point in pose]
            for pose in poses
        ]

    def close(self) -> None:
        self._network.close()
