"""Reading the landed tables and writing the curated ones.

Tables live as Parquet folders.  Jobs that write take a root folder; the
runnable jobs derive it from the session's ``spark.checkpoint.dir`` -- the
shared folder a cluster names for durable intermediate data -- so no job
ever writes to a machine-local temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.schemas import DIMENSION_SCHEMAS, RAW_FEED_SCHEMA

DIMENSIONS = ["teams", "players", "games", "lineups"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; the feed and dimensions bind to their
    declared schemas by column name."""
    path = table_path(data_dir, name)
    if name == "pitch_feed":
        return spark.read.schema(RAW_FEED_SCHEMA).parquet(path)
    if name in DIMENSION_SCHEMAS:
        return spark.read.schema(DIMENSION_SCHEMAS[name]).parquet(path)
    return spark.read.parquet(path)


def read_dimensions(spark: SparkSession, data_dir: str, names: Sequence[str] = DIMENSIONS) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared durable folder (``spark.checkpoint.dir``).

    Where the session names none, a scratch folder serves only if driver and
    executors are one process; a cluster without the setting is an error,
    since its executors would not see each other's files.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="dugout-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/dugout/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared folder and go on from there, so that a lost
    executor costs a reread and no recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def load_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows by column name: ``append`` (the default), ``overwrite`` or ``errorifexists``."""
    if mode not in ("append", "overwrite", "errorifexists"):
        raise ValueError(f"unknown load mode {mode!r}")
    df.write.mode(mode).parquet(path)


def verify_load(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Row count of each loaded table as ``(table_name, row_count)``.

    Counts come from Parquet footers where possible; nothing but the counts
    reaches the driver.
    """
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


#: Columns that lookups filter on, the one with the commonest values first, and pitches to a file.
CLUSTERED_BY = ("pitch_type", "game_date", "game_id", "pitcher_id", "batter_id", "hit_type")
ROWS_PER_FILE = 2_000_000
#: Ranges that each column is divided into: a power of two.
RANGES = 16


def _place(df: DataFrame, column: str) -> Column:
    """A number that orders the column's values as they are, NULL first; text by its first 6 bytes."""
    c, kind = F.col(column), df.schema[column].dataType.typeName()
    if kind == "date":
        c = F.unix_date(c)
    elif kind == "string":
        c = F.conv(F.rpad(F.hex(F.substring(c.cast("binary"), 1, 6)), 12, "0"), 16, 10)
    return F.coalesce(c.cast("double"), F.lit(float("-inf")))


def clustering_key(df: DataFrame, columns: Sequence[str], bounds: Sequence[Sequence[float]]) -> Column:
    """The range that each column's value lies in, the ranges' binary digits interleaved.

    Rows with close keys are close in every column, as far as that is possible.
    """
    ranges = [sum(((_place(df, c) > b).cast("bigint") for b in edges), F.lit(0)) for c, edges in zip(columns, bounds)]
    key = F.lit(0).cast("bigint")
    for digit in reversed(range(RANGES.bit_length() - 1)):
        for r in ranges:
            key = F.shiftleft(key, 1) + F.shiftright(r, digit).bitwiseAND(F.lit(1))
    return key


def write_clustered(
    df: DataFrame, path: str, columns: Sequence[str] = CLUSTERED_BY, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write rows so that a filter on any of ``columns`` reads only part of the files.

    Every column is divided into ranges of about equally many rows, and rows are ordered by all
    columns' ranges at once.  So each file, and each row group in it, spans only some of the values of every
    column, and the smallest and largest values that Parquet keeps let readers skip the others.
    The number of files follows from the number of rows.
    """
    shares = [n / RANGES for n in range(1, RANGES)]
    told = df.agg(F.count(F.lit(1)), *(F.percentile_approx(_place(df, c), shares, 1000) for c in columns)).first()
    # A common value may be several bounds at once, which keeps the halves of the ranges equally full.
    bounds = [edges or [] for edges in told[1:]]
    keyed = df.withColumn("_key", clustering_key(df, columns, bounds))
    files = max(1, -(-told[0] // rows_per_file))
    # The columns themselves order the rows of one key, and keep a large key from filling a file alone.
    order = ["_key", *columns]
    keyed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_key").write.mode("errorifexists").parquet(path)


def table_schemas() -> dict:
    """Declared schemas of the six tables, parents before children."""
    from dugout.schemas import AT_BATS_SCHEMA, PITCHES_SCHEMA

    return {**DIMENSION_SCHEMAS, "at_bats": AT_BATS_SCHEMA, "pitches": PITCHES_SCHEMA}


def create_tables(spark: SparkSession, root: str) -> None:
    """(Re)create the six tables under ``root`` as empty typed Parquet tables.

    Safe to repeat: each table is replaced by an empty one with its declared
    schema.  Loads never call this implicitly.
    """
    for name, schema in table_schemas().items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/{name}")


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast to a table's declared columns and types by name.

    Omitted columns take their default (runner flags false, runs 0, a
    lineup's ``is_starter`` true) or NULL; an explicit NULL stays NULL;
    decimals round half away from zero to their scale.
    """
    from dugout.schemas import COLUMN_DEFAULTS

    defaults = COLUMN_DEFAULTS.get(table, {})
    cols = []
    for f in table_schemas()[table].fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)
