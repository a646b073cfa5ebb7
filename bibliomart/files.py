"""File utilities that use the Hadoop FileSystem API to support any file system Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    file_system, path = resolve_path(spark, directory)
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def size_in_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = resolve_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a text file atomically by writing and renaming a temporary file. Never overwrite an existing file."""
    parent_dir = location.rpartition("/")[0]
    temp_location = f"{parent_dir}/_pending-{uuid4().hex}"
    file_system, path = resolve_path(spark, temp_location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_path(spark, temp_location, location)


def commit_path(spark: SparkSession, temp_location: str, location: str) -> None:
    """Rename a fully written file or directory to its final location, which must not already exist."""
    file_system, path = resolve_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    if not file_system.rename(resolve_path(spark, temp_location)[1], path):
        raise OSError(f"could not rename {temp_location} to {location}")
