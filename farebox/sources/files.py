"""File sources: Parquet and CSV file sets, lookups and landed-file audits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import ddl


def scan_parquet(spark: SparkSession, paths: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """One or many Parquet files (globs allowed); ``columns`` prunes the scan."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def scan_csv_typed(spark: SparkSession, paths: str | list[str], columns: list[tuple[str, str]],
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """CSV with a header read with a declared schema, plain or gzip.

    Nothing is inferred.  A value that does not parse as its declared type
    fails the job (``FAILFAST``) instead of turning into NULL; empty fields
    are NULL.
    """
    return (spark.read.schema(ddl(columns))
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .option("timestampNTZFormat", timestamp_format)
            .option("timestampFormat", timestamp_format)
            .csv(paths))


def scan_csv_inferred(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """CSV files with a header whose column types are inferred."""
    return spark.read.csv(paths, header=True, inferSchema=True)


def load_lookup(df: DataFrame, key: str, key_type: str = "int", na_values: Iterable[str] = ()) -> DataFrame:
    """A small dimension: key cast to ``key_type``; ``na_values`` become NULL.

    By default literal texts such as ``NA`` stay text.
    """
    na = list(na_values)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name == key:
            c = c.cast(key_type)
        elif na and f.dataType.simpleString() == "string":
            c = F.when(c.isin(na), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def scan_union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union inputs whose columns differ; a missing column becomes NULL.

    Types are widened by ``unionByName``; cast first where a fixed type is
    wanted.
    """
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Register files in place under a table name and return the table.

    Partition folders (``col=value``) are discovered and registered, so
    filters on partition columns prune folders.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{location}'")
    if spark.catalog.getTable(name) and spark.sql(f"DESCRIBE TABLE {name}").where("col_name = '# Partition Information'").count():
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def month_range(start: str, end: str) -> list[str]:
    """``yyyy-MM`` labels from ``start`` up to and including ``end``."""
    y, m = map(int, start.split("-"))
    ey, em = map(int, end.split("-"))
    out = []
    while (y, m) <= (ey, em):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Files under ``folder`` as (path, file_name, size_bytes), read lazily.

    The ``binaryFile`` source lists in parallel and does not open a file
    unless its content column is selected.
    """
    df = (spark.read.format("binaryFile")
          .option("pathGlobFilter", glob)
          .option("recursiveFileLookup", True)
          .load(folder)
          .select("path", F.col("length").alias("size_bytes")))
    return df.withColumn("file_name", F.regexp_extract("path", r"([^/]+)$", 1))


def scan_periods(spark: SparkSession, root: str, services: list[str], start: str, end: str,
                 template: str = "{service}_tripdata_{month}.parquet") -> DataFrame:
    """Read the service x month files of a range; missing months are skipped.

    The folder is listed once and only files named by the range are read, in
    one multi-path read per service; the services are then united by column
    name.  A column whose type differs between services becomes text.
    ``service`` and ``month`` come from the file name.
    """
    wanted = {template.format(service=s, month=m) for s in services for m in month_range(start, end)}
    names = [r.path for r in list_files(spark, root).where(F.col("file_name").isin(sorted(wanted))).select("path").collect()]
    if not names:
        raise FileNotFoundError(f"no file of {services} {start}..{end} under {root}")
    per_service = [[n for n in names if n.rsplit("/", 1)[1] in {template.format(service=s, month=m)
                                                                for m in month_range(start, end)}] for s in services]
    df = _united([_tagged(spark.read.option("mergeSchema", True).parquet(*paths)) for paths in per_service if paths])
    return df


def _united(frames: list[DataFrame]) -> DataFrame:
    kinds: dict[str, set[str]] = {}
    for df in frames:
        for name, kind in df.dtypes:
            kinds.setdefault(name, set()).add(kind)
    mixed = {name for name, found in kinds.items() if len(found) > 1}
    return scan_union_by_name([df.withColumns({c: F.col(c).cast("string") for c in df.columns if c in mixed})
                               for df in frames])


def _tagged(df: DataFrame) -> DataFrame:
    """Add the service and month that the file name holds."""
    fname = F.col("_metadata.file_name")
    return (df.withColumn("service", F.regexp_extract(fname, r"^([a-z]+)_tripdata", 1))
              .withColumn("month", F.regexp_extract(fname, r"(\d{4}-\d{2})", 1)))


def _first_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the first four bytes of each listed file (any Arrow filesystem)."""
    from pyarrow import fs

    for batch in batches:
        heads = []
        for path in batch["path"]:
            filesystem, inner = fs.FileSystem.from_uri(path)
            with filesystem.open_input_stream(inner) as f:
                heads.append(f.read(4))
        yield batch.assign(head=heads)


def audit_landing_files(spark: SparkSession, folder: str, expected: list[str]) -> DataFrame:
    """Status of each expected file: ``valid``, ``missing`` or ``not_parquet``.

    Files are listed without reading them; the four-byte ``PAR1`` magic is
    read per file inside the executors, so large files are never loaded
    whole.  ``size_bytes`` is NULL for a missing file.
    """
    found = list_files(spark, folder).select("path", "file_name", "size_bytes")
    heads = found.mapInPandas(_first_bytes, "path string, file_name string, size_bytes bigint, head binary")
    landed = heads.select("file_name", "size_bytes",
                          (F.col("head") == F.lit(bytearray(b"PAR1"))).alias("is_parquet"))
    wanted = spark.createDataFrame([(n,) for n in expected], "file_name string")
    joined = wanted.join(landed, "file_name", "left")
    status = (F.when(F.col("size_bytes").isNull(), F.lit("missing"))
              .when(F.col("is_parquet"), F.lit("valid"))
              .otherwise(F.lit("not_parquet")))
    return joined.select("file_name", status.alias("status"), F.col("size_bytes").cast("bigint"))
