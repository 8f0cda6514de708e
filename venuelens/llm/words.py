"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import string
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.session import new_run_dir


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    ``lower`` would also change letters beyond ASCII, so it serves only texts
    without any; those are recognised by having as many bytes as characters.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    What follows starts from the files, so a lost executor repeats none of the
    work before them and every later reader sees the same rows.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Give this library to the session's Python workers, as ``--py-files`` would."""
    package, application = Path(__file__).parents[1], spark.sparkContext.applicationId
    if application not in _shipped and package.is_dir():
        archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-"), f"{package.name}.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(package.rglob("*.py")):
                out.write(source, source.relative_to(package.parent))
        spark.sparkContext.addPyFile(str(archive))
        _shipped.add(application)


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the corpus; workers that read it have this library at hand."""
    ship_library(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
