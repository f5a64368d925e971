"""Distribute this package's code to executors so they need no installation or build step."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from posewright.runtime.storage import scratch_path, write_new_file

PACKAGE = "posewright"

_ship_lock = threading.Lock()
_python_shipped = weakref.WeakSet()
_java_classes = weakref.WeakKeyDictionary()


def ship_python(spark: SparkSession) -> None:
    """Make the package importable in Python workers. Later calls in the same application are no-ops."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc not in _python_shipped:
            modules = dict(_iter_modules(resources.files(PACKAGE), PACKAGE))
            sc.addPyFile(_publish_archive(spark, "zip", modules))
            _python_shipped.add(sc)


def ship_java(spark: SparkSession, package: str, class_name: str):
    """Compile ``<package>/<class_name>.java`` with Spark's bundled Janino, distribute the JAR and return the class."""
    class_cache = _java_classes.setdefault(spark.sparkContext, {})
    with _ship_lock:
        if (package, class_name) not in class_cache:
            class_cache[package, class_name] = _compile_java(spark, package, class_name)
    return class_cache[package, class_name]


def _compile_java(spark: SparkSession, package: str, class_name: str):
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files(package)
        .joinpath(f"{class_name}.java")
        .read_text(encoding="utf-8")
    )
    class_files = {
        f"{key.replace('.', '/')}.class": bytes(code)
        for key, code in compiler.getBytecodes().items()
    }
    spark._jsc.addJar(_publish_archive(spark, "jar", class_files))
    return compiler.getClassLoader().loadClass(f"{package}.{class_name}")


def _iter_modules(directory: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _publish_archive(
    spark: SparkSession, extension: str, members: Mapping[str, bytes]
) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return write_new_file(
        spark, f"{scratch_path(spark, PACKAGE)}.{extension}", buffer.getvalue()
    )
