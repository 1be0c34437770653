"""Readers and writers for CSV with headers: census downloads, panels passed between jobs and user-supplied panels."""

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    trim,
    when,
)

from epipanel.sources import schemas
from epipanel.sources.tables import nan_to_null

CSV_NULL_VALUE = "NA"

# Strings may contain line breaks, so files are not splittable. Capping rows per file keeps the scan parallel.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": CSV_NULL_VALUE,
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", compressed: bool = False
) -> None:
    """Write ``df`` as a directory of CSV files with headers. ``compressed`` enables gzip, which is read transparently."""
    writer = df.write.mode(mode).options(
        maxRecordsPerFile=ROWS_PER_FILE, lineSep="\n", **_CSV_OPTIONS
    )
    if compressed:
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", "THREE"
        )
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with a header, failing if the header does not match ``schema`` or a row is malformed."""
    reader = spark.read.schema(schema).options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    return nan_to_null(reader.csv(path))


def _header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_population_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``name`` and ``popestimate<year>`` columns of a census file, ignoring case and any other columns.

    Every row has a name, so a name parsed as null is restored to the literal ``NA``.
    """
    header = _header(spark, path)
    name_cols = [column for column in header if column.lower() == "name"]
    estimate_cols = [
        column
        for column in header
        if re.fullmatch(rf"{schemas.ESTIMATE_PREFIX}\d{{4}}", column.lower())
    ]
    if not name_cols or not estimate_cols:
        raise ValueError(
            f"{path} is not a census file: it needs a name and yearly estimates, but has {header}"
        )
    schema = ", ".join(
        f"`{column}` {'double' if column in estimate_cols else 'string'}"
        for column in header
    )
    selected_cols = (
        col(column).alias(column.lower()) for column in (*name_cols, *estimate_cols)
    )
    return (
        read_csv(spark, path, schema)
        .select(*selected_cols)
        .fillna({"name": CSV_NULL_VALUE})
    )


def write_panel_csv(panel_df: DataFrame, path: str) -> None:
    """Export a panel, overwriting any previous export. Nulls, NaNs and empty strings are all written as ``NA``."""
    df = nan_to_null(panel_df.select(schemas.PANEL_COLUMNS))
    empty_to_null_exprs = {
        name: nullif(name, lit("")) for name, dtype in df.dtypes if dtype == "string"
    }
    write_csv(df.withColumns(empty_to_null_exprs), path, "overwrite")


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported panel using the panel schema."""
    return read_csv(spark, path, schemas.PANEL_SCHEMA)


def check_panel_header(spark: SparkSession, path: str) -> None:
    """Fail fast, before any long-running job, if the file at ``path`` lacks a panel column that cannot be derived."""
    header = CsvSource(spark, path).names
    if missing_cols := [
        name
        for name in schemas.column_names(schemas.AREA_WEEKS_SCHEMA)
        if name not in header
    ]:
        raise ValueError(
            f"{path} is not a panel export: it lacks the column(s) {', '.join(missing_cols)}"
        )


class CsvSource:
    """A CSV file or directory whose columns are resolved by the ``names`` in its header.

    Columns that are not requested are ignored: they may be in any order and have empty or duplicate names.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        options = _CSV_OPTIONS | {
            "header": False,
            "multiLine": True,
            "mode": "FAILFAST",
        }
        self._lines = spark.read.options(**options).csv(path)
        self._header = self._lines.first() or ()
        # A spreadsheet's byte order mark (BOM) becomes part of the first column name and prevents it being unquoted.
        self.names = [
            re.sub('^\ufeff"?(.*?)"?$', r"\1", name or "") for name in self._header
        ]

    def read(self, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
        """Read ``columns``, a mapping of output name to (source column, type), where type is string, date or double.

        ``NA``, blank numbers and non-finite numbers become null. Any other value that cannot be cast fails the read.
        So does a file whose column positions differ from the first file's, because its header is parsed as a data row.
        """
        required_cols = dict.fromkeys(name for name, _ in columns.values())
        if missing_cols := [name for name in required_cols if name not in self.names]:
            raise ValueError(
                f"{self._path} lacks the column(s) {', '.join(missing_cols)}"
            )
        if duplicate_cols := [
            name for name in required_cols if self.names.count(name) > 1
        ]:
            raise ValueError(
                f"{self._path} has several columns named {', '.join(duplicate_cols)}"
            )
        col_indices = {name: self.names.index(name) for name in required_cols}
        row_values = array(*(self._lines[index] for index in col_indices.values()))
        is_data_row = ~row_values.eqNullSafe(
            lit([self._header[index] for index in col_indices.values()])
        )

        def cast_column(name: str, dtype: str) -> Column:
            raw = self._lines[col_indices[name]]
            if dtype == "string":
                return nullif(raw, lit(""))
            error_msg = concat(
                lit(
                    f"the column {name} of {self._path} has a value that is no {dtype}: "
                ),
                raw,
            )
            value = when(
                is_data_row & (trim(raw) != ""),
                coalesce(raw.try_cast(dtype), raise_error(error_msg)),
            )
            return when(F.abs(value) < math.inf, value) if dtype == "double" else value

        return self._lines.filter(is_data_row).select(
            *(cast_column(*spec).alias(name) for name, spec in columns.items())
        )
