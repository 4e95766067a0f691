"""Path operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append ``names`` to a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a Hadoop glob pattern."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    fs, path = _resolve(spark, pattern)
    return len(fs.globStatus(path) or []) > 0


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file rather than a folder."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    fs, path = _resolve(spark, location)
    fs.create(path).close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, path = _resolve(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def delete(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder if it exists."""
    fs, path = _resolve(spark, location)
    fs.delete(path, True)


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
