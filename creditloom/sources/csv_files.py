"""Reader for a full loan table in CSV files with headers, used for the initial load of a lender's history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import require_columns
from creditloom.functions import sql
from creditloom.sources.csv_exports import DECIMAL_PATTERN, infer_field_types
from creditloom.sources.csv_lines import to_numbered_records, read_multiline_csv
from creditloom.sources.schemas import LOAN_COLUMNS, NULL_TOKENS
from creditloom.sources.storage import materialize, resolve_table_path

# Quotes are escaped by doubling. Whitespace is preserved because term values look like " 36 months".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SCIENTIFIC_NUMBER_PATTERN = f"{DECIMAL_PATTERN}(?:[eE][-+]?[0-9]+)?"
_STORAGE_TYPES = {
    "integer": "bigint",
    "double": "double",
    "empty": "double",
    "string": "string",
}


def read_loan_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    declared: Mapping[str, str] = LOAN_COLUMNS,
    multiline: bool = True,
    id_column: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory, optionally selecting ``columns``, and convert null tokens to null.

    Columns are cast to their ``declared`` types, and an invalid value fails the job. Undeclared column types are
    inferred from all their values. If the file lacks ``id_column``, it is added with generated row IDs.

    Even a single file is read in parallel, with a shuffle to reassemble lines into records. If no field contains a
    line break, disable ``multiline`` to avoid the shuffle.
    """
    path = resolve_table_path(spark, path, "CSV file")
    options = CSV_OPTIONS | {"mode": "FAILFAST"}
    records = (
        read_multiline_csv(spark, path, options)
        if multiline
        else to_numbered_records(spark.read.csv(path, **options))
    )
    raw_df = records.select("fields.*")
    columns, types = list(columns or raw_df.columns), dict(declared)
    require_columns(raw_df, *columns)
    select_exprs = [f"fields.{sql.quoted(column)}" for column in columns]
    if id_column and id_column not in columns:
        select_exprs.insert(0, f"string(number) AS {sql.quoted(id_column)}")
        columns, types[id_column] = [id_column, *columns], "bigint"
    raw_df = records.selectExpr(*select_exprs)
    undeclared = [column for column in columns if column not in types]
    if multiline and undeclared:
        raw_df = materialize(raw_df)
    if undeclared:
        fields_df = raw_df.selectExpr(
            f"array({', '.join(map(sql.quoted, undeclared))}) AS fields"
        )
        inferred_types = infer_field_types(
            fields_df, undeclared, _SCIENTIFIC_NUMBER_PATTERN
        ).collect()
        types.update(
            (row.column_name, _STORAGE_TYPES[row.inferred_type])
            for row in inferred_types
        )
    typed_df = raw_df.selectExpr(
        *(_cast_field_sql(sql.quoted(column), types[column]) for column in columns)
    )
    return typed_df.selectExpr(
        *(
            f"{sql.value_or_null(name, dtype)} AS {sql.quoted(name)}"
            for name, dtype in typed_df.dtypes
        )
    )


def _cast_field_sql(field: str, data_type: str) -> str:
    """Build a SQL cast that accepts integers like 36.0, which pandas writes for integer columns with nulls."""
    integer_expr = (
        f"IF(endswith({field}, '.0'), left({field}, length({field}) - 2), {field})"
    )
    value_expr = integer_expr if data_type in ("int", "bigint") else field
    return f"CAST(IF({sql.is_in(field, NULL_TOKENS)}, NULL, {value_expr}) AS {data_type}) AS {field}"
