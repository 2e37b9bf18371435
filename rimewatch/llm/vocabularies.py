"""Locate and read the vocabulary files of public tokenizers."""

import os

from pyspark.sql import SparkSession


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from local disk or any file system that Spark can access.

    The contents are shipped with the tasks, so executors do not need a local copy.
    """
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])
