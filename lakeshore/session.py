"""Session defaults and the shared storage location."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings the library relies on.  UTC keeps TIMESTAMP_NTZ and TIMESTAMP
#: values aligned; adaptive execution coalesces small shuffles, splits skewed
#: join partitions and turns joins into broadcasts only when a side measures
#: small.  Streaming state (the latest row of every order key) lives in
#: RocksDB, which spills to local disk instead of holding it on the JVM heap.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeshore",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for durable intermediate data.

    This is ``spark.checkpoint.dir``; every executor can reach it, unlike a
    machine-local temporary folder.  The warehouse directory is the fallback.
    """
    for value in (spark.conf.get("spark.checkpoint.dir", None),
                  spark.sparkContext.getCheckpointDir()):
        if value:
            return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def data_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Path and bytes of every data file below ``folder``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append((status.getPath().toString(), status.getLen()))
    return found


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For small derived tables that several later steps read: each of them then
    reads the stored result instead of recomputing it from the sources.  The
    folder is the cluster's ``spark.checkpoint.dir``, so a lost executor does
    not lose the data.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
