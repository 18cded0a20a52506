"""Session settings and the shared folder for lineage cuts."""

from __future__ import annotations

import uuid
import weakref

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from runtime
# sizes and splits skewed join partitions; timestamps are wall-clock values.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starforge", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` (keys with ``_`` for ``.``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` when the context has none yet; without
    that setting, a ``_checkpoints`` folder under ``spark.sql.warehouse.dir``.
    That fallback is refused on a cluster when it lies on a machine's own disk,
    where other executors would not find what one of them writes.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if _machine_local(configured) and not sc.master.startswith("local"):
            raise ValueError(f"{configured} is local to one machine; set spark.checkpoint.dir to a folder all executors share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _machine_local(path: str) -> bool:
    return path.startswith(("file:", "/"))


# Folder of each frame that materialize() returned and that is still referenced.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def new_folder(spark: SparkSession, label: str) -> str:
    """A path for intermediate files in the checkpoint folder, removed when the session's JVM ends."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _hadoop(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return the written rows.

    This cuts the lineage like ``checkpoint()`` but computes the input only
    once, and later reads are columnar. Each call writes a new folder, which
    goes with :func:`discard` or at the end of the session.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    _written[written] = path
    return written


def discard(*frames: DataFrame) -> None:
    """Remove the files of frames that :func:`materialize` returned and nothing reads any more."""
    for df in frames:
        path = _written.pop(df, None)
        if path:
            file_system, hadoop_path = _hadoop(df.sparkSession, path)
            file_system.delete(hadoop_path, True)


def _hadoop(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder of any storage that Spark reaches; none if it doesn't exist."""
    file_system, path = _hadoop(spark, folder)
    return [status.getPath().getName() for status in file_system.listStatus(path)] if file_system.exists(path) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file of any storage that Spark reaches."""
    file_system, hadoop_path = _hadoop(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Make a small text file, whole or not at all; False if there is one already."""
    folder, name = path.rsplit("/", 1)
    file_system, source = _hadoop(spark, f"{folder}/_{name}-{uuid.uuid4().hex}")
    stream = file_system.create(source)
    stream.write(bytearray(text.encode()))
    stream.close()
    fs = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    context = fs.FileContext.getFileContext(file_system.getUri(), spark._jsc.hadoopConfiguration())
    target = file_system.makeQualified(fs.Path(path))
    if not file_system.exists(target):
        try:
            context.rename(file_system.makeQualified(source), target, options)
            return True
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception):
                raise
    file_system.delete(source, False)
    return False
