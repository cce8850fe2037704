"""Saved models, found again by the tables they were made from.

Models lie in ``<models folder>/<kind>/<data>/<version>``.  ``data`` stands for
the input files (their paths, sizes and times of change) and the settings, so
changed tables get a model of their own.  A version counts once its mark is there,
which is written last: one that a stopped run left half written is never loaded.

The folder is ``clvspark.models.dir`` if set, else one below the output folder
that all runs share.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clvspark.session import output_base

MODELS_CONF = "clvspark.models.dir"
COMPLETE = "_COMPLETE"


def data_version(spark: SparkSession, paths: list[str], settings: object = None) -> str:
    """A name for the files below ``paths`` as they are now, and the settings."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select("path", "length", "modificationTime")
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*"))).first()
    return hashlib.sha256(repr((*found, settings)).encode()).hexdigest()[:24]


class ModelRegistry:
    """The versions of one kind of model for one state of the data."""

    def __init__(self, spark: SparkSession, kind: str, data: str):
        base = spark.conf.get(MODELS_CONF, None) or f"{output_base(spark)}/models"
        self.root = f"{base.rstrip('/')}/{kind}/{data}"
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[str]:
        folder = self._path(self.root)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(folder)) if self._fs.exists(folder) else []

    def newest(self) -> str | None:
        """Folder of the newest complete model, if there is one."""
        complete = (v for v in reversed(self._versions()) if self._fs.exists(self._path(f"{self.root}/{v}/{COMPLETE}")))
        return next((f"{self.root}/{v}" for v in complete), None)

    def publish(self, write: Callable[[str], object]) -> str:
        """Have ``write`` save a model to a new folder, and make it the newest."""
        last = max((int(v.split("-")[0]) for v in self._versions()), default=0)
        folder = f"{self.root}/{last + 1:06d}-{uuid.uuid4().hex[:8]}"
        write(folder)
        self._fs.create(self._path(f"{folder}/{COMPLETE}"), False).close()
        return folder
