"""Tables and binary files in the folder that all executors share.

An operator that reads an intermediate result more than once writes it there,
so a lost executor costs only the tasks it was running. These folders are left
for the cluster's own clean-up of its checkpoint folder, since the DataFrames
that operators return still read them.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_dir


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder for binary files that tasks write."""
    path = run_dir(spark, name)
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(inner, recursive=True)
    return path


def create_file(folder: str, stem: str, suffix: str) -> tuple[str, object]:
    """A new file of its own for one attempt of a task: its name and stream.

    A repeated attempt writes another file. Readers only open the names that the
    finished attempts returned.
    """
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    system, inner = fs.FileSystem.from_uri(folder)
    return name, system.open_output_stream(f"{inner}/{name}", compression=None)


def open_file(folder: str, name: str):
    """Random-access input of a file that ``create_file`` made."""
    system, inner = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{inner}/{name}")
