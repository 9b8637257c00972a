"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's entry names, non-recursively. Return an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    if not (statuses := fs.listStatus(hadoop_path)):
        return []
    # Fetch all paths as one string, `{path,path}`, to avoid several Py4J calls per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{joined_paths[1:-1]}".split(
        f",{paths[0].getParent().toString().rstrip('/')}/"
    )[1:]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def make_temporary_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory that is deleted on application exit. Raise if it already exists."""
    fs, hadoop_path = _resolve(spark, directory)
    if fs.exists(hadoop_path):
        raise FileExistsError(directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
