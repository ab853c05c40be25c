"""Comma-separated text, written and read back without losing anything.

UTF-8 with a header line; fields with commas, quotes or line breaks are quoted and inner
quotes doubled. An empty field is NULL, a quoted empty field is empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Quoted fields may hold line breaks, so one task reads a whole file; writers keep files short for that.
FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
ROWS_PER_FILE = 1_000_000

# What text may stand for a value of each type.
PATTERNS = {
    "double": r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def write_text(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write text columns into the new folder ``path``."""
    df.write.mode("errorifexists").options(**FORMAT, maxRecordsPerFile=ROWS_PER_FILE, compression=compression).csv(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, named by the header. Files whose headers differ stop the read."""
    # Without a null text of its own the reader would take quoted empty fields for NULL.
    return spark.read.options(**FORMAT, multiLine="true", enforceSchema="false", nullValue="\u0000").csv(path)


def parsed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """The named text columns as ``double`` or ``date``; columns that ``df`` lacks are passed over.

    A value that is neither NULL nor of its type stops the job with an error that names the column.
    """

    def value(name: str, dtype: str) -> Column:
        text = F.col(name)
        typed = F.when(text.rlike(PATTERNS[dtype]), text.try_cast(dtype))
        wrong = F.concat(F.lit(f"column '{name}' holds no {dtype}: "), text)
        return F.when(text.isNotNull() & typed.isNull(), F.raise_error(wrong)).otherwise(typed)

    return df.withColumns({name: value(name, dtype) for name, dtype in types.items() if name in df.columns})
