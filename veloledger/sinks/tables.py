"""Writing bronze and derived tables.

Tables are written with Spark's own writer in a configurable format
(``parquet`` by default; ``delta`` where its package is installed). A table is
addressed by a folder and, optionally, a catalog name; registering it in the
catalog makes it readable with SQL.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(identifier: str) -> str:
    """Quote a multipart identifier (``catalog.schema.table``)."""
    return ".".join(f"`{part.strip('`')}`" for part in identifier.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """CREATE NAMESPACE IF NOT EXISTS, optionally at a given folder."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def append(df: DataFrame, path: str | None = None, fmt: str = "parquet", table: str | None = None,
           partition_by: list[str] | None = None) -> int:
    """Append ``df`` to the table at ``path``; return the number of rows written.

    With ``table`` alone, the catalog decides where the table lies.

    The count is taken by an observation on the write itself, so the data is
    produced once (no second action to count it).
    """
    obs = Observation("appended")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table:
        namespace = table.rsplit(".", 1)[0] if "." in table else None
        if namespace:
            ensure_namespace(df.sparkSession, namespace)
        (writer.option("path", path) if path else writer).saveAsTable(quote(table))
    else:
        writer.save(path)
    return int(obs.get.get("rows", 0))


def load_once(df: DataFrame, table: str, load: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the named table as the load ``load``, creating schema and table if missing.

    The rows carry their load in the partition column ``load_id``; repeating a
    load replaces its own rows, so it is never there twice.
    """
    spark = df.sparkSession
    if "." in table:
        ensure_namespace(spark, table.rsplit(".", 1)[0])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} ({columns}, load_id string) "
              f"USING {fmt} PARTITIONED BY (load_id)")
    names = ", ".join(quote(c) for c in df.columns)
    spark.sql(f"INSERT OVERWRITE TABLE {quote(table)} PARTITION (load_id = '{load}') SELECT {names} FROM {{rows}}",
              rows=df)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a table folder written by this module."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# --- tables replaced by date ---------------------------------------------------
#
# ``rows/run=<run>/<date column>=<date>`` holds what each run wrote, and
# ``published/run=<run>`` the dates that the run replaced. The second folder is
# written last and holds one file, so a run takes effect as a whole or not at
# all. The latest run that published a date owns it. Readers that started
# earlier go on with the files they had: no run changes another one's files.

def _published(spark: SparkSession, path: str) -> DataFrame | None:
    folder = f"{path}/published"
    if not path_exists(spark, folder):
        return None
    return spark.read.schema("day date, number long, columns string, run string").parquet(folder)


def replace_dates(df: DataFrame, path: str, date_col: str, dates: list, fmt: str = "parquet") -> None:
    """Make ``df`` the whole content of ``dates`` in the table at ``path``; other dates stay.

    A date of the list without rows in ``df`` becomes empty. Rows of other
    dates are not written. A failure before the last step leaves all dates as
    they were. Jobs may write at the same time if they own different dates.
    """
    if not dates:
        return
    spark = df.sparkSession
    before = _published(spark, path)
    number = 1 + ((before.agg(F.max("number")).first()[0] or 0) if before is not None else 0)
    run = f"r{uuid.uuid4().hex}"
    (df.where(F.col(date_col).isin(dates)).write.format(fmt).partitionBy(date_col)
     .save(f"{path}/rows/run={run}"))
    replaced = spark.createDataFrame([(d, number, df.schema.json()) for d in dates],
                                     "day date, number long, columns string")
    replaced.coalesce(1).write.parquet(f"{path}/published/run={run}")


def read_dates(spark: SparkSession, path: str, date_col: str, dates: list | None = None,
               fmt: str = "parquet") -> DataFrame | None:
    """Rows of a table written by :func:`replace_dates` (of some dates only, if given).

    None if nothing was published yet. The driver holds one entry per date.
    """
    published = _published(spark, path)
    if published is None:
        return None
    owners = published.groupBy("day").agg(F.max(F.struct("number", "run", "columns")).alias("o")).collect()
    if not owners:
        return None
    schema = T.StructType.fromJson(json.loads(max(r["o"] for r in owners)["columns"]))
    if dates is not None:
        owners = [r for r in owners if r["day"] in set(dates)]
    live = spark.createDataFrame([(r["day"], r["o"]["run"]) for r in owners], f"`{date_col}` date, run string")
    runs = sorted({r["o"]["run"] for r in owners})
    if not runs:
        return spark.createDataFrame([], schema)
    rows = (spark.read.format(fmt).schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
            .option("basePath", f"{path}/rows").load([f"{path}/rows/run={run}" for run in runs]))
    # one row per date, so its size is bounded
    return rows.join(F.broadcast(live), [date_col, "run"], "left_semi").select(*schema.names)


def merge_dates(updates: DataFrame, path: str, date_col: str, combine, fmt: str = "parquet") -> list:
    """Merge ``updates`` into the dates they touch of the table at ``path``.

    Only those dates are read, combined with the new rows by ``combine`` (a
    DataFrame -> DataFrame function that must be idempotent, such as keeping
    the best row per key) and replaced. Returns the touched dates.
    """
    spark = updates.sparkSession
    touched = [r[0] for r in updates.select(date_col).distinct().collect()]
    if not touched:
        return []
    stored = read_dates(spark, path, date_col, touched, fmt)
    merged = updates if stored is None else stored.select(*updates.columns).unionByName(updates)
    replace_dates(combine(merged), path, date_col, touched, fmt)
    return touched
