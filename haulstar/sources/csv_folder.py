"""Loading any folder of CSV files: one stored table per file, with types inferred from all its values.

No schema is declared. A column gets the narrowest type that holds every one of
its values without losing anything, so codes with leading zeros stay text.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstar.sources.store import Run, TableStore, together

_REJECTED = "_rejected_record"
_OPTIONS = {"header": True, "escape": '"', "columnNameOfCorruptRecord": _REJECTED,
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_WHOLE = r"^-?(0|[1-9]\d*)$"
_NUMBER = r"^-?((0|[1-9]\d*)(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_DATE = r"^\d{4}-\d\d-\d\d$"
_MOMENT = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?$"


def _digits(number: Column) -> Column:
    """The significant digits of a number's text."""
    mantissa = F.regexp_replace(number, r"[eE].*$|[-.]", "")
    return F.regexp_replace(mantissa, "^0+|0+$", "")


def type_tests(value: Column) -> dict[str, Column]:
    """For each type, narrowest first, whether a text can be stored as that type and read back the same."""
    is_long = value.rlike(_WHOLE) & value.try_cast("long").isNotNull() & (value != "-0")
    # Numbers and dates start with "-", "." or a digit, which stand side by side before ":"; most other text needs no pattern.
    numeric = (value >= "-") & (value < ":")
    # A double holds any 15 digits; longer numbers and those with an exponent are compared.
    short = (F.length(value) <= 15) & ~F.lower(value).contains("e")
    return {
        "boolean": (F.length(value) <= 5) & F.lower(value).isin("true", "false"),
        "bigint": numeric & is_long,
        "double": numeric & value.rlike(_NUMBER) & (short | (
            (is_long | ~value.rlike(_WHOLE) | (value == "-0"))
            & (_digits(value) == _digits(value.try_cast("double").cast("string"))))),
        "date": numeric & (F.length(value) == 10) & value.rlike(_DATE) & value.try_cast("date").isNotNull(),
        "timestamp_ntz": numeric & (F.length(value) >= 16) & value.rlike(_MOMENT) & value.try_cast("timestamp_ntz").isNotNull(),
        "string": F.lit(True),
    }


def csv_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and path of every ``<name>.csv`` in a folder, be it a file or a folder of part files."""
    try:
        files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.csv").select("path").collect()
    except AnalysisException:
        return {}
    names = {re.search(r"([^/]+)\.csv(/[^/]+)?$", row["path"]).group(1) for row in files}
    return {name: f"{folder.rstrip('/')}/{name}.csv" for name in sorted(names)}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, plus the whole record where it doesn't have the header's number of fields.

    A file is read in parallel pieces unless a quoted value in it spans lines,
    which shows by a line with an odd number of quotes.
    """
    line, quote = F.col("value"), F.lit('"')
    odd = line.contains(quote) & ((F.length(line) - F.length(F.replace(line, quote))) % 2 == 1)
    spans_lines = spark.read.text(path).where(odd).limit(1).count() > 0
    reader = spark.read.options(**_OPTIONS).option("multiLine", spans_lines)
    columns = reader.csv(path).columns
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in [*columns, _REJECTED])
    return reader.schema(schema).csv(path)


def load_csv_table(run: Run, name: str, path: str) -> DataFrame | None:
    """Store one CSV file as the table ``name``; its columns with their types, rows and filled values.

    Records that don't fit the header go to the table ``<name>_rejected``, whole and as far as they could be parted
    into fields. A file without a header gives no table.
    """
    text = read_csv_text(run.store.spark, path)
    columns = [c for c in text.columns if c != _REJECTED]
    if not columns:
        return None
    quoted = [F.col(f"`{c.replace('`', '``')}`") for c in columns]
    accepted = text.where(F.col(_REJECTED).isNull())
    # A test that no value fails holds for NULLs too; a column without values is text.
    found = text.agg(F.count(_REJECTED).alias("rejected"), F.count_if(F.col(_REJECTED).isNull()).alias("rows"), *[
        F.struct(F.count_if(kept & (c != "")).alias("filled"),
                 *[F.coalesce(F.bool_and(F.when(kept & (c != ""), test)), F.lit(False)).alias(kind)
                   for kind, test in type_tests(c).items()]).alias(f"c{i}")
        for i, c in enumerate(quoted) for kept in [F.col(_REJECTED).isNull()]]).collect()[0]
    kinds = [next((kind for kind in type_tests(F.lit("")) if found[f"c{i}"][kind]), "string") for i in range(len(columns))]
    run.write(name, accepted.select(*[(c if kind == "string" else F.when(c != "", c).cast(kind)).alias(column)
                                      for c, kind, column in zip(quoted, kinds, columns)]))
    if found["rejected"]:
        run.write(f"{name}_rejected", text.where(F.col(_REJECTED).isNotNull()))
    return run.store.spark.createDataFrame(
        [(name, column, kind, found["rows"], found[f"c{i}"]["filled"]) for i, (column, kind) in enumerate(zip(columns, kinds))],
        "table_name string, column_name string, column_type string, row_count long, filled_count long")


def load_csv_folder(folder: str, store: TableStore) -> DataFrame:
    """Store every CSV file of a folder as a table named after it, all in one build that replaces the earlier one.

    Returns one row per table and column. Quoted values may hold separators,
    quotes and line breaks; an empty field is NULL.
    """
    run = store.new_run()
    loaded = together(lambda table: load_csv_table(run, *table), csv_tables(store.spark, folder).items())
    reports = [report for report in loaded if report is not None]
    if not reports:
        raise FileNotFoundError(f"no CSV file with a header in {folder}")
    run.commit()
    return reduce(DataFrame.unionByName, reports)
