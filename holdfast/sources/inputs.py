"""Readers for the input tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.operators.association import class_sizes
from holdfast.schema import KEY, TABLE_SCHEMAS, TARGET
from holdfast.session import get_job_dir
from holdfast.sources import files
from holdfast.sources.delimited import is_semicolon_delimited, read_delimited
from holdfast.sources.outputs import Table


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str = "the input"
) -> None:
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` (a file or directory), falling back to the table ``NAME`` written by an earlier job.

    The customer table can also be supplied as ``subscribers.csv``; see ``read_customer_file``.
    """
    path = f"{data_dir}/{name}"
    if not files.exists(spark, f"{path}.parquet"):
        if (table := Table(spark, path)).exists():
            return table.read()
        if name == "subscribers" and files.exists(spark, f"{path}.csv"):
            return read_customer_file(spark, f"{path}.csv")
    return spark.read.parquet(f"{path}.parquet")


def _has_integer_key(df: DataFrame) -> bool:
    if (KEY, "bigint") not in df.dtypes:
        return False
    return df.groupBy(KEY).agg(F.count("*").alias("n")).filter("n > 1").isEmpty()


def read_customer_file(
    spark: SparkSession, path: str, labelled: bool = True
) -> DataFrame:
    """Read a customer CSV file or directory, inferring the schema from all rows.

    The dialect is detected from the header: comma-delimited with decimal points, or semicolon-delimited with
    decimal commas and NA as an additional null marker. A ``churn`` column is required and, if ``labelled``, must
    be 0 or 1 in every row. Surrogate keys are generated unless ``customer_id`` contains unique integers.
    Jobs scan the data several times, so it is parsed once and materialized as Parquet.
    """
    csv_options = (
        {}
        if is_semicolon_delimited(spark, path)
        else {"separator": ",", "decimal": ".", "markers": [""]}
    )
    df = read_delimited(spark, path, **csv_options)
    df = df.toDF(
        *(
            name.lower() if name.lower() in (KEY, TARGET) else name
            for name in df.columns
        )
    )
    require_columns(df, [TARGET], path)
    label = F.col(TARGET).try_cast("double")
    df = df.withColumn(TARGET, F.when(label.isin(0, 1), label.cast("int")))
    if labelled:
        class_sizes(df)
    if not _has_integer_key(df):
        df = df.withColumn(KEY, F.monotonically_increasing_id())
    return Table(spark, get_job_dir(spark, "customer_file")).replace(df).read()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream with its declared schema, processing each new file once."""
    reader = spark.readStream.schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # The streaming file source only accepts directories and globs, so match a single file with a glob.
    return reader.parquet(
        f"{data_dir}/{{{name}}}.parquet" if files.is_file(spark, path) else path
    )


def read_data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a semicolon-delimited data dictionary with a header and two columns: variable name and meaning.

    A multi-line CSV file is read sequentially by a single task, so the generated IDs preserve line order.
    """
    entries_df = spark.read.csv(
        path,
        schema="variable_name string, meaning string",
        sep=";",
        header=True,
        escape='"',
        multiLine=True,
    )
    return entries_df.select(
        F.monotonically_increasing_id().alias("line_no"), "variable_name", "meaning"
    )
