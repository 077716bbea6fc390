"""Distribute this library to the executors so that it does not need to be installed on them."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame

import barsignal
from barsignal.folders import new_temp_path, write_file

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(df: DataFrame) -> DataFrame:
    """Make this library importable on the executors and return ``df`` unchanged.

    Does nothing if the library is running from an archive, since the executors already have it.
    """
    spark = df.sparkSession
    package_dir = Path(barsignal.__file__).parent
    if spark.sparkContext not in _contexts_with_library and package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_temp_path(spark, 'library')}.zip"
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_library.add(spark.sparkContext)
    return df
