"""Strict parsing of records from CSV exports of the loan table.

Spark's CSV parser repairs broken quoting and reads "1e3" or " 7" as numbers, which would let corrupt records
into the table. This module validates each record against a regex built from the declared schema. Parsing runs
entirely in the JVM without a shuffle.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import sql
from creditloom.sources.schemas import LOAN_COLUMNS, NULL_TOKENS
from creditloom.sources.tables import create_small_dataframe

# Accepted numeric formats.
INTEGER_PATTERN = "-?[0-9]+"
DECIMAL_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"

SKIPPED, ACCEPTED = "skipped", "accepted"
REJECT_REASONS = ("malformed", "bad_number", "no_id")

# These patterns are unambiguous, so matching takes linear time and cannot overflow the stack on long fields.
_QUOTED_BODY_PATTERN = '[^"]*(?:""[^"]*)*+'
_ANY_FIELD_PATTERN = f'(?:[^",]*|"{_QUOTED_BODY_PATTERN}")'
_FIELD_BODY_PATTERN = f'\\G"?+((?<="){_QUOTED_BODY_PATTERN}|[^",]*)"?+,'

# Splits a well-formed record into fields and strips their enclosing quotes.
_SPLIT_FIELDS_SQL = f"""IF(contains(record_text, '"'),
                 regexp_extract_all(record_text || ',', {sql.literal(_FIELD_BODY_PATTERN)}, 1),
                 split(record_text, ',', -1))"""

# A number of at most this many characters cannot overflow its type.
_MAX_SAFE_LENGTH = {"int": 9, "bigint": 18, "double": 308}


def parse_records(
    records: DataFrame, columns: Sequence[str] = tuple(LOAN_COLUMNS)
) -> DataFrame:
    """Validate records and add ``verdict``, ``loan_id`` and the typed loan ``columns``. Verdicts, by precedence:

    - "skipped": a header, or a null or empty record;
    - "malformed": broken quoting, or a field count that does not match the loan schema;
    - "bad_number": a numeric field, selected or not, that is neither missing nor a plain number that fits its type;
    - "no_id": missing loan ID;
    - "accepted".

    The loan columns are null for the first three verdicts.
    """
    columns = list(dict.fromkeys(["loan_id", *columns]))
    field_refs = {
        column: f"fields[{index}]" for index, column in enumerate(LOAN_COLUMNS)
    }
    matches_schema = _matches_fields_sql(
        "record_text", map(_field_pattern, LOAN_COLUMNS.values())
    )
    has_overflow = " OR ".join(
        _overflow_check_sql(field_refs[name], dtype)
        for name, dtype in LOAN_COLUMNS.items()
        if dtype != "string"
    )
    casts = ", ".join(
        f"{_cast_field_sql(field_refs[name], LOAN_COLUMNS[name])} AS {name}"
        for name in columns
    )
    # Binding the fields in a SQL lambda splits each record once, and predicate pushdown cannot duplicate the split.
    valid_fields = f"filter(IF(record_no <> 1 AND {matches_schema}, array({_SPLIT_FIELDS_SQL}), NULL), fields -> NOT ({has_overflow}))"
    loans = records.selectExpr(
        "*",
        f"inline_outer(transform({valid_fields}, fields -> struct(true AS is_read, {casts})))",
    )
    verdict_expr = f"""CASE
        WHEN record_no = 1 OR coalesce(record_text, '') = '' THEN '{SKIPPED}'
        WHEN is_read IS NULL THEN IF({_well_formed_sql()}, 'bad_number', 'malformed')
        WHEN loan_id IS NULL THEN 'no_id'
        ELSE '{ACCEPTED}' END AS verdict"""
    return loans.selectExpr(*records.columns, verdict_expr, *columns)


def select_accepted_loans(parsed: DataFrame) -> DataFrame:
    """Return the loans from accepted records, with their source file and export timestamp."""
    return parsed.filter(F.col("verdict") == ACCEPTED).drop(
        "record_no", "record_text", "verdict"
    )


def select_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their raw text and ``reject_reason``."""
    return parsed.filter(F.col("verdict").isin(*REJECT_REASONS)).selectExpr(
        "record_id",
        "file_name",
        "record_no",
        "exported_at",
        "record_text",
        "verdict AS reject_reason",
    )


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Compute each file's record count, counts by verdict and total accepted loan amount."""
    verdicts = (SKIPPED, ACCEPTED, *REJECT_REASONS)
    return parsed.groupBy("file_name").agg(
        F.expr("count(*) AS n_records"),
        *(
            F.expr(f"count_if(verdict = '{verdict}') AS n_{verdict}")
            for verdict in verdicts
        ),
        F.expr(
            f"coalesce(sum(loan_amnt) FILTER (WHERE verdict = '{ACCEPTED}'), 0D) AS total_loan_amnt"
        ),
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer column types from all well-formed records. A single non-numeric value makes a column a string."""
    well_formed = records.filter(f"record_no <> 1 AND {_well_formed_sql()}")
    return infer_field_types(
        well_formed.selectExpr(f"{_SPLIT_FIELDS_SQL} AS fields"), list(LOAN_COLUMNS)
    )


def infer_field_types(
    df: DataFrame, column_names: Sequence[str], number_pattern: str = DECIMAL_PATTERN
) -> DataFrame:
    """Count values by format at each position of the string array ``fields``, and infer a type that fits them all."""
    value_formats = df.selectExpr("posexplode(fields) AS (slot, field)").selectExpr(
        "slot + 1 AS position",
        f"""CASE WHEN field IS NULL OR {sql.is_in("field", NULL_TOKENS)} THEN NULL
                 WHEN NOT {_matches_fields_sql("field", [number_pattern])} THEN 'other'
                 WHEN trim(LEADING '-0123456789' FROM field) = '' THEN 'whole' ELSE 'fraction' END AS shape""",
    )
    counts = value_formats.groupBy("position").agg(
        F.count("shape").alias("n_present"),
        *(
            F.expr(f"count_if(shape = '{fmt}') AS n_{fmt}")
            for fmt in ("whole", "fraction", "other")
        ),
    )
    column_positions = create_small_dataframe(
        df.sparkSession, enumerate(column_names, 1), "position int, column_name string"
    )
    inferred_type_expr = """CASE WHEN n_present = 0 THEN 'empty' WHEN n_other > 0 THEN 'string'
                       WHEN n_fraction > 0 THEN 'double' ELSE 'integer' END AS inferred_type"""
    column_counts = column_positions.join(counts, "position", "left").fillna(0)
    return column_counts.selectExpr("column_name", *counts.columns, inferred_type_expr)


def _matches_fields_sql(text_expr: str, field_patterns: Iterable[str]) -> str:
    pattern = "\\A" + ",".join(field_patterns) + "\\z"
    return f"{text_expr} RLIKE {sql.literal(pattern)}"


def _well_formed_sql() -> str:
    return _matches_fields_sql("record_text", [_ANY_FIELD_PATTERN] * len(LOAN_COLUMNS))


def _field_pattern(data_type: str) -> str:
    if data_type == "string":
        return _ANY_FIELD_PATTERN
    number_pattern = DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN
    value_pattern = "|".join([number_pattern, *map(re.escape, NULL_TOKENS)])
    return f'(?:{value_pattern}|"(?:{value_pattern})")'


def _overflow_check_sql(field: str, data_type: str) -> str:
    cast_expr = f"try_cast({field} AS {data_type})"
    out_of_range = (
        f"abs({cast_expr}) = double('inf')"
        if data_type == "double"
        else f"{cast_expr} IS NULL"
    )
    return f"(octet_length({field}) > {_MAX_SAFE_LENGTH[data_type]} AND {out_of_range})"


def _cast_field_sql(field: str, data_type: str) -> str:
    value_expr = (
        f"""replace({field}, '""', '"')"""
        if data_type == "string"
        else f"CAST({field} AS {data_type})"
    )
    return f"IF({sql.is_in(field, NULL_TOKENS)}, NULL, {value_expr})"
