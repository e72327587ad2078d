"""Stored tables and files: replace, upsert, read back and export.

Tables are partitioned Parquet folders. Three rules keep them safe for
readers and for reruns:

* A full replacement is written to a fresh staging folder beside the target
  and only then moved into place, so a build that fails leaves the previous
  target intact and readers never see a half-written table. The previous
  table is moved aside to a ``.previous-<run>`` folder rather than deleted.
* An upsert rewrites only the date partitions its source touches: the
  touched partitions are read, keys present in the source are replaced, other
  rows are kept, and the merged partitions are written in full to a staging
  folder before each one is moved into place; the folders they replace are
  moved aside, never deleted. Applying the same source twice gives the same
  table, so a rerun after a stop completes the upsert.
* ``recover_table`` finishes the folder moves of a replace or upsert that
  stopped between two renames; every write and refresh calls it first.
* Working folders come from the session's ``spark.checkpoint.dir``, which on a
  cluster names a shared file system; nothing is written to a machine-local
  temporary folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# CSV options that round-trip text exactly: nothing trimmed, quotes escaped by
# doubling, NULL as an empty field, timestamps with offset and microseconds.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",  # text may hold line breaks
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class TableMissingError(FileNotFoundError):
    """The stored target table does not exist."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, jpath = _fs_path(spark, path)
    found = fs.listStatus(jpath) if fs.exists(jpath) else []
    return [status.getPath().getName() for status in found if status.isDirectory()]


def table_exists(spark: SparkSession, path: str) -> bool:
    """A stored table exists once its folder holds a committed write."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs_path(spark, src)
    _, jdst = _fs_path(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def work_dir(spark: SparkSession) -> str:
    """The shared working folder: the session's ``spark.checkpoint.dir``.

    When the session names none, a folder under the session's warehouse
    directory (shared storage on a cluster) is used and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not context.master.startswith("local") and not re.match(r"(?!file:)[a-z0-9]+:", warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = warehouse.rstrip("/") + "/_panorama_work"
    if not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the working folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with a fixed schema, columns in schema order.

    The schema is passed because an empty partitioned table has no files to
    infer it from, and because the partition column would otherwise come back
    last and with an inferred type.
    """
    if not table_exists(spark, path):
        raise TableMissingError(f"no stored table at {path}")
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _write_partitioned(
    df: DataFrame, path: str, partition_by: str, cluster_by: Sequence[str], mode: str
) -> None:
    # Range-partitioned on the partition column and then the clustering
    # columns: a large date is split over several tasks (and a hot
    # municipality over several more when the clustering key goes deeper),
    # while rows of one municipality stay together and sorted within a file,
    # so Parquet row-group statistics can skip them.
    laid_out = df.repartitionByRange(F.col(partition_by), *[F.col(c) for c in cluster_by])
    laid_out = laid_out.sortWithinPartitions(partition_by, *cluster_by)
    laid_out.write.mode(mode).partitionBy(partition_by).parquet(path)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: str = "data_referencia",
    cluster_by: Sequence[str] = ("id_municipio",),
) -> None:
    """Replace the table at ``path`` in full, or create it.

    The new rows are written to a staging folder first; only a complete write
    is moved into place.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex
    target = path.rstrip("/")
    recover_table(spark, target)
    staging = f"{target}.staging-{run}"
    _write_partitioned(df, staging, partition_by, cluster_by, "errorifexists")
    if path_exists(spark, target):
        _rename(spark, target, f"{target}.previous-{run}")
    _rename(spark, staging, target)


def is_any_of(column: str, values: Sequence, kind: DataType | str) -> Column:
    """Whether the column holds one of the values, which may be given as text."""
    return F.col(column).isin([F.lit(value).cast(kind) for value in values])


def upsert_table(
    source: DataFrame,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    partition_by: str = "data_referencia",
    cluster_by: Sequence[str] = ("id_municipio",),
    partitions: Sequence | None = None,
    materialize: bool = True,
) -> None:
    """Upsert ``source`` into the stored table by ``keys``, never deleting.

    Source keys must be unique and the partition column must follow from the
    key. Matched keys take the source row (NULLs included), new keys are
    inserted, and every other row of the table stays as it is. Only the
    partitions present in the source are rewritten.

    ``partitions`` may name the partition values the source touches when the
    caller already knows them. By default the source is checkpointed first,
    so it is computed once although it feeds both that list and the merge;
    ``materialize=False`` skips this for a source that is already persisted.
    """
    spark = source.sparkSession
    recover_table(spark, path)
    if not table_exists(spark, path):
        raise TableMissingError(f"no stored table at {path} to upsert into")
    src = source.select(*schema.fieldNames())
    if materialize:
        work_dir(spark)
        src = src.checkpoint()
    if partitions is None:
        # The touched partition values: one per month in the source, a short list.
        # As text, since Python has no dates after the year 9999.
        values = src.select(F.col(partition_by).cast("string")).distinct()
        partitions = [r[0] for r in values.collect()]
    touched = list(partitions)
    if not touched:
        return
    current = read_stored(spark, path, schema).filter(
        is_any_of(partition_by, touched, schema[partition_by].dataType)
    )
    kept = current.join(src.select(*keys), list(keys), "left_anti")
    merged = kept.unionByName(src)
    # The merged partitions are written in full beside the table first, then
    # swapped in one folder at a time; replaced folders are moved aside, not
    # deleted, so no stored row is ever lost.
    run = uuid.uuid4().hex
    target = path.rstrip("/")
    staging = f"{target}.staging-{run}"
    _write_partitioned(merged, staging, partition_by, cluster_by, "errorifexists")
    _swap_partitions(spark, staging, target, f"{target}.swapped-{run}")


def recover_table(spark: SparkSession, path: str) -> None:
    """Finish what a stopped replace or upsert of ``path`` left half done.

    * A replacement moves the old table aside (``.previous-<run>``) and then
      its complete staged copy (``.staging-<run>``) in; if it stopped in
      between, the staged copy is moved in now.
    * An upsert moves each touched partition aside (``.swapped-<run>``) and
      then its merged copy in from ``.staging-<run>``; a partition left absent
      gets its merged copy moved in now. Partitions not yet moved aside keep
      their old rows, so repeating the upsert completes it.

    Both assume one writer per table. Nothing is deleted.
    """
    jvm = spark.sparkContext._jvm
    target = path.rstrip("/")
    fs, target_path = _fs_path(spark, target)
    parent = target_path.getParent()
    if not fs.exists(parent):
        return
    name = target_path.getName()
    siblings = [st for st in fs.listStatus(parent) if st.isDirectory()]

    def runs(kind: str) -> list:
        prefix = f"{name}.{kind}-"
        found = []
        for st in siblings:
            entry = st.getPath().getName()
            if entry.startswith(prefix):
                run = entry[len(prefix) :]
                found.append((st.getModificationTime(), run))
        return sorted(found)

    if not fs.exists(target_path):
        for _, run in reversed(runs("previous")):
            staged = f"{parent.toString()}/{name}.staging-{run}"
            if table_exists(spark, staged):
                _rename(spark, staged, target)
                break
    if not fs.exists(target_path):
        return
    for _, run in runs("swapped"):
        _, staged_root = _fs_path(spark, f"{parent.toString()}/{name}.staging-{run}")
        aside = f"{parent.toString()}/{name}.swapped-{run}"
        if not fs.exists(staged_root):
            continue
        for part in fs.listStatus(staged_root):
            part_name = part.getPath().getName()
            in_place = fs.exists(jvm.org.apache.hadoop.fs.Path(target_path, part_name))
            # Only a partition this run already moved aside is missing its copy.
            moved = fs.exists(jvm.org.apache.hadoop.fs.Path(f"{aside}/{part_name}"))
            if part.isDirectory() and moved and not in_place:
                _rename(spark, part.getPath().toString(), f"{target}/{part_name}")


def _swap_partitions(spark: SparkSession, staging: str, target: str, aside: str) -> None:
    fs, staging_root = _fs_path(spark, staging)
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(staging_root):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        current = jvm.org.apache.hadoop.fs.Path(f"{target}/{name}")
        if fs.exists(current):
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(aside))
            _rename(spark, f"{target}/{name}", f"{aside}/{name}")
        _rename(spark, status.getPath().toString(), f"{target}/{name}")


def export_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    max_rows: int = 0,
) -> bool:
    """Write ``df`` as UTF-8 CSV with a header; nothing is written for an empty table.

    ``columns`` picks and orders the exported columns; ``max_rows`` caps the
    number of rows (0 exports all). The rows are computed once, written to a
    staging folder beside ``path`` and moved into place only when there is at
    least one, so readers never see a partial export. Returns whether
    anything was written.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"{path} already exists; exports go to a new location")
    out = df.select(*columns) if columns else df
    if max_rows and max_rows > 0:
        out = out.limit(max_rows)
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(staging)
    written = spark.read.schema(out.schema).options(**CSV_OPTIONS).csv(staging)
    if written.isEmpty():
        # The staging folder was made by this call and holds no rows.
        fs, staging_path = _fs_path(spark, staging)
        fs.delete(staging_path, True)
        return False
    _rename(spark, staging, path.rstrip("/"))
    return True


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV back with a fixed schema (ids keep leading zeros)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # No text stands for NULL: an empty unquoted field is NULL and a quoted
    # empty field ("") is the empty string, as they were written.
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", None)
    return reader.csv(path)
