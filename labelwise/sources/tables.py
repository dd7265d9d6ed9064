"""Reading and writing the corpus as CSV, JSON Lines and Parquet tables.

CSV follows RFC 4180 quoting: a field holding a quote, separator or line
break is quoted, a quote inside a field is doubled, and newlines, carriage
returns, tabs and leading or trailing spaces are kept. A null is written as an unquoted empty field and an empty string as
``""``, and the reader tells the two apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POST_SCHEMA = T.StructType(
    [
        T.StructField("target", T.DoubleType()),
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)
POST_STRING_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in POST_SCHEMA])

# What the CSV reader reports for an unquoted empty field. The writer puts a
# null as an unquoted empty field and an empty string as "", so only a null
# reads back as this marker, which the reader turns into null.
_CSV_NULL_MARKER = "\uffff\u0000null\u0000\uffff"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # Otherwise the first line break in the file, perhaps inside a value, would decide what the others become.
    "lineSep": "\n",
    "nullValue": _CSV_NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Most partitions a small scan is spread over; beyond this, task overhead
# outweighs the parallel text work on a table that fits in one row group.
MAX_SPREAD = 64


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """A named Parquet table of a data folder (``<data_dir>/<name>.parquet``).

    A file written as one row group is scanned by one task. With ``spread``,
    a scan with fewer partitions than the cluster has cores (up to
    ``MAX_SPREAD``) is spread out round-robin, so row-wise work after it runs
    in parallel; a large table already scans in many partitions and is left
    as it is. Small fixed tables should be read with ``spread=False``.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if spread:
        target = min(spark.sparkContext.defaultParallelism, MAX_SPREAD)
        try:
            partitions = df.rdd.getNumPartitions()
        except Exception:  # sessions without RDD access keep the scan as it is
            return df
        if partitions < target:
            df = df.repartition(target)
    return df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a folder of CSV files with a header; ``overwrite`` replaces earlier output."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    strict: bool = True,
    infer: bool = False,
    line_breaks: bool = True,
    **options: str,
) -> DataFrame:
    """Read a CSV folder written by ``write_csv``, or any other with ``options`` to match.

    With a schema, a value that does not parse fails the read when ``strict``
    and becomes null otherwise. Without one, every column is text unless
    ``infer`` asks Spark to guess types. ``header`` and ``encoding`` are among
    the options.

    Values may hold line breaks, so each file is read by one task, however large
    it is. Say ``line_breaks=False`` where no value holds one: then large files
    are divided among tasks.
    """
    own = {"multiLine": str(line_breaks).lower()}
    reader = spark.read.options(**CSV_READ_OPTIONS | own | options).option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def as_strings(df: DataFrame) -> DataFrame:
    """Every column as text: doubles in shortest form ('4.0'), integers as digits."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def write_json_lines(df: DataFrame, path: str, mode: str = "append", null_as: str | None = "") -> None:
    """Append rows as JSON Lines with every value a JSON string.

    ``null_as`` replaces nulls (the empty string by default); with None the
    field is written as JSON null.
    """
    cols = []
    for c in df.columns:
        s = F.col(c).cast("string")
        cols.append((F.coalesce(s, F.lit(null_as)) if null_as is not None else s).alias(c))
    df.select(cols).write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", "false").json(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", **options) -> None:
    """Write a table in any Spark format; Parquet by default."""
    df.write.format(fmt).mode(mode).options(**options).save(path)


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    return spark.read.format(fmt).options(**options).load(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. In local
    mode, where every task sees the same disk, a fresh local folder is set up
    when none is configured.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile

    sc.setCheckpointDir(tempfile.mkdtemp(prefix="labelwise-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one job's output."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, cutting its lineage.

    Later passes read the stored rows instead of recomputing the plan, and a
    lost executor does not send them back to the original inputs.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Unlike a checkpoint, the table is compressed, and it has a known size, so Spark
    broadcasts it in a join where it is small and shuffles it where it is not.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast text columns of any table, and say which values did not parse.

    A value that does not parse becomes null, and its column's name goes into
    the array ``bad_columns``. With ``strict`` the first such value fails the
    job instead, and no column is added.
    """
    bad = {c: F.col(c).isNotNull() & F.col(c).try_cast(kind).isNull() for c, kind in types.items()}
    if strict:

        def cast(column: str, kind: str):
            message = F.concat(F.lit(f"{column} does not parse as {kind}: "), F.col(column))
            return F.when(bad[column], F.raise_error(message).cast(kind)).otherwise(F.col(column).try_cast(kind))

        return df.withColumns({c: cast(c, kind) for c, kind in types.items()})
    names = F.array_compact(F.array(*(F.when(is_bad, F.lit(c)) for c, is_bad in bad.items())))
    return df.withColumn("bad_columns", names).withColumns({c: F.col(c).try_cast(kind) for c, kind in types.items()})
