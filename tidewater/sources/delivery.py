"""Tables that are delivered as CSV files, loaded without changing a value.

Padding, quotes, line breaks inside a value and the difference between an empty text and none are kept; parsing
dates and trimming is left to the plans. Lines that do not fit the schema are set aside with their raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.sinks import replace_table, write_quarantine

# What writer and reader of a delivery agree on. A quote inside a value is doubled. Only "" is an empty text; a
# value that isn't there at all is NULL, for which the reader needs a mark that no value has.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_NO_VALUE = "\u0000"
_RAW = "_raw_line"


def load_delivery(spark: SparkSession, path: str, name: str, schema: T.StructType, out_dir: str) -> DataFrame:
    """Load the CSV files at ``path`` into a stored table, registered as the view ``name``; return it.

    Each file starts with a header line, which must name the columns of ``schema`` in order. The table is stored
    under ``out_dir/name`` and lines that don't fit under ``out_dir/quarantine/name``. Loading again replaces both.
    As values may hold line breaks, a file is read by one task; deliver a large table as many files.
    """
    given = T.StructType([*schema.fields, T.StructField(_RAW, T.StringType())])
    rows = (spark.read.options(**CSV_FORMAT, multiLine="true", enforceSchema="false", mode="PERMISSIVE", nullValue=_NO_VALUE,
                               columnNameOfCorruptRecord=_RAW).schema(given).csv(path))
    parsed = replace_table(rows, f"{out_dir}/parsed/{name}")
    write_quarantine(parsed.where(F.col(_RAW).isNotNull()).select(F.col(_RAW).alias("raw_line")), f"{out_dir}/quarantine/{name}")
    table = replace_table(parsed.where(F.col(_RAW).isNull()).drop(_RAW), f"{out_dir}/{name}")
    table.createOrReplaceTempView(name)
    return spark.table(name)


def deliver_csv(table: DataFrame, path: str) -> None:
    """Write a table as such a delivery."""
    table.write.mode("overwrite").options(**CSV_FORMAT).csv(path)
