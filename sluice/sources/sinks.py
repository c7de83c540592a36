"""Writing job results: text lines, JSON lines, slot folders and warehouse tables.

Slot outputs are written with Spark's overwrite mode into the slot's own folder, so a
rerun replaces exactly that slot and leaves every other slot untouched (dynamic partition
overwrite would keep stale files when the new result is empty). Files become visible only
when the job commits (the v1 file output committer), so a stopped run leaves no partial
files next to the previous ones.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _writer(df: DataFrame, single_file: bool):
    # repartition(1) adds a shuffle in front of the single writer, so the work upstream
    # of it stays parallel; coalesce(1) would collapse the whole plan into one task.
    out = df.repartition(1) if single_file else df
    return out.write.mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", "1")


def write_text_lines(df: DataFrame, path: str, column: str = "url", single_file: bool = True) -> None:
    """Write each non-NULL value of ``column`` as one bare line (no brackets) to ``path``."""
    lines = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    _writer(lines, single_file).text(path)


def write_json_lines(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write one JSON object per row to ``path``; NULL fields are omitted."""
    _writer(df, single_file).option("ignoreNullFields", "true").json(path)


def slot_path(root: str, folder: str) -> str:
    return f"{root.rstrip('/')}/{folder}"


@contextlib.contextmanager
def exclusive_run(spark: SparkSession, key: str):
    """Run the body as the only active run of job ``key`` in this application.

    Jobs are tagged with ``key``; a previous run with the same tag that is still going is
    cancelled first, the way the hourly launcher ends a run that overran its hour.
    """
    sc = spark.sparkContext
    tag = f"sluice-{key}"
    sc.cancelJobsWithTag(tag)
    sc.addJobTag(tag)
    try:
        yield
    finally:
        sc.removeJobTag(tag)


def write_table(df: DataFrame, name: str, mode: str = "append", path: str | None = None,
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as warehouse table ``name`` (created if missing) in ``mode``."""
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder for one run's outputs."""
    from sluice.session import checkpoint_dir

    return f"{checkpoint_dir(spark).rstrip('/')}/sluice-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, computes the plan once, and the files survive the
    loss of the executors that wrote them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the visible sub-folders of ``root`` (none when it does not exist)."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path)
                  if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))


def write_folders(df: DataFrame, root: str, keys: list[str], fmt: str, name=None) -> list[str]:
    """Write ``df`` as one folder per distinct ``keys`` value under ``root``, in one job.

    Rows are range-partitioned on ``keys`` and written once with ``partitionBy`` into a
    hidden staging folder of this run, then each partition folder is renamed to
    ``root/<name(values)>`` (by default the values joined with ``-``); an old folder of
    that name is first moved aside into the staging folder, which is removed at the end.
    Folders of other keys are left untouched. ``fmt`` is ``text`` or ``json``. Returns the
    folder names written.
    """
    spark = df.sparkSession
    name = name or (lambda values: "-".join(values))
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    # Range partitioning on the keys (then the other columns) spreads a large slot over
    # several tasks while each task still holds only a few slots, so no task has to write
    # a hot slot alone and the number of files stays close to the number of tasks.
    ranged = df.repartitionByRange(*keys, *[c for c in df.columns if c not in keys])
    writer = ranged.write.mode("overwrite").partitionBy(*keys)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "true")
    getattr(writer, fmt)(staging)
    written = []
    replaced = f"{staging}/_replaced"
    fs, _ = _fs(spark, root)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    unescape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName

    def walk(prefix: str, values: list[str], depth: int) -> None:
        if depth == len(keys):
            target = slot_path(root, name(values))
            if fs.exists(jvm_path(target)):
                # Swap: the old folder moves into this run's staging folder (removed
                # below with it) and the new one takes its place; no data is copied.
                fs.mkdirs(jvm_path(replaced))
                fs.rename(jvm_path(target), jvm_path(f"{replaced}/{name(values)}"))
            fs.rename(jvm_path(prefix), jvm_path(target))
            written.append(name(values))
            return
        for sub in list_folders(spark, prefix):
            if "=" in sub:
                # partitionBy escapes characters such as ':' and '/' in folder names.
                value = unescape(sub.split("=", 1)[1])
                walk(f"{prefix}/{sub}", values + [value], depth + 1)

    walk(staging, [], 0)
    fs.delete(jvm_path(staging), True)
    return written
