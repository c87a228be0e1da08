"""Directory and marker file utilities for any file system Spark is configured to use."""

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Matches Spark output: part files, batch partitions, and hidden marker and checksum files.
_SPARK_OUTPUT_GLOB = "{part-*,batch=*,_*,.*}"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process (local mode)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def overlaps(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths, once fully qualified, are equal or one contains the other."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    shorter, longer = sorted(
        (qualify_path(first_path), qualify_path(second_path)), key=len
    )
    return longer.startswith(shorter)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if a path contains anything but previous Spark output, to avoid overwriting unrelated files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    _, output_glob = _resolve_hadoop_path(
        spark, re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path) + f"/{_SPARK_OUTPUT_GLOB}"
    )
    if len(fs.globStatus(output_glob) or ()) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output, and is left as it is"
        )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so a crash cannot leave it partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_metadata_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a file or directory by total size and latest modification time, without reading its data."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    last_modified = max(
        (status.getModificationTime() for status in fs.listStatus(hadoop_path)),
        default=0,
    )
    return f"{get_size_bytes(spark, path)}-{last_modified}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} cannot be moved to {target}")
