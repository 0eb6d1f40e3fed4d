"""File system operations that Spark's readers and writers do not provide. They work on any Hadoop path."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's entry names using a single listing call, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(entries)
    return f",{listing[1:-1]}".split(f",{fs.makeQualified(hadoop_path).toString()}/")[
        1:
    ]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def has_only_non_spark_files(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is non-empty but has no marker or part files from a successful or failed Spark write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) or not fs.listStatus(hadoop_path):
        return False
    return not fs.globStatus(
        hadoop_path.suffix("/{_SUCCESS,_temporary,__magic*,part-*}")
    )


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory; `new_path` must not exist yet."""
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot move {path} to {new_path}.")
