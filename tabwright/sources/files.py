"""Read and write small files (rules, schemas, stored queries) on any storage accessible to the cluster.

Paths are resolved through the Hadoop FileSystem API, so any path supported by ``spark.read`` works here.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


class CorruptFileError(ValueError):
    """Raised when a file exists but its contents are unreadable or invalid."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    # Bypass the checksum files Hadoop keeps on mounted disks, which would make it reject manually edited rules.
    if is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    ):
        file_system = file_system.getRawFileSystem()
    return file_system, hadoop_path


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of all paths matching a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the folders that match a glob pattern and contain a ``_SUCCESS`` marker."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{pattern}/_SUCCESS")
    return [
        status.getPath().getParent().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named subfolder of ``parent``. Only that subfolder is deleted on application exit."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named subfolder of ``parent``. Only that subfolder is deleted when the context exits."""
    path = make_temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a single file, overwriting it if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    try:
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
    except (Py4JJavaError, UnicodeDecodeError) as error:
        raise CorruptFileError(f"{path} cannot be read") from error


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError as error:
        raise CorruptFileError(f"{path} is not valid JSON: {error}") from error


def write_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    write_json(spark, path, schema.jsonValue())


def read_schema(spark: SparkSession, path: str) -> StructType:
    schema_json = read_json(spark, path)
    try:
        return StructType.fromJson(schema_json)
    except (KeyError, TypeError, ValueError) as error:
        raise CorruptFileError(f"{path} does not hold a table schema") from error
