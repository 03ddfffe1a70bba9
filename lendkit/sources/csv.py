"""CSV readers: type inference as the wide recipe reads, and token-aware typed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendkit.functions.text import is_na_token, parse_decimal, strip
from lendkit.schema import NA_TOKENS
from lendkit.session import checkpoint_dir


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV.  Without a schema the types are inferred; empty fields become NULL."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def read_text_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Headed CSV files with every field as text, also those with quotes or line breaks inside.

    Every file has ``columns``, in an order of its own that its header tells; a header that is
    repeated inside a file is no row.  The files are parsed once and kept under the session's
    checkpoint folder; one header for each file is then joined to its rows.
    """
    checkpoint_dir(spark)
    places = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(columns))])
    parsed = spark.read.options(multiLine=True, escape='"').schema(places).csv(path)
    fields = F.array(*places.names)
    is_header = F.array_sort(fields) == F.lit(sorted(columns))
    rows = parsed.select(F.col("_metadata.file_path").alias("file"), fields.alias("fields"), is_header.alias("is_header")).checkpoint()
    headers = rows.where("is_header").groupBy("file").agg(F.first("fields").alias("header"))
    found = rows.where("is_header is not true").join(headers, "file")
    return found.select(*(F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1).alias(c) for c in columns))


def read_csv_na(spark: SparkSession, path: str, schema: T.StructType, na_values: list[str] | None = None) -> DataFrame:
    """A headed CSV where missing-value tokens such as ``NA`` also mean NULL.

    Every field is read as text, stripped, turned into NULL when it equals a token,
    and then converted to the declared type.  Numbers must be in decimal notation;
    other text in a numeric column becomes NULL.
    """
    tokens = list(NA_TOKENS if na_values is None else na_values)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.option("header", True).schema(text_schema).csv(path)
    cols = []
    for field in schema.fields:
        s = strip(F.col(field.name))
        clean = F.when(~is_na_token(s, tokens), s)
        if isinstance(field.dataType, T.StringType):
            cols.append(clean.alias(field.name))
        elif isinstance(field.dataType, T.NumericType):
            cols.append(parse_decimal(clean).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(clean.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)
