"""Tests for CSV record validation, parsing and file imports. All records are synthetic and some are malformed."""

import csv
import io
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from creditloom.errors import MissingColumnError, MissingInputError
from creditloom.plans.ingestion import import_loan_book
from creditloom.sources.csv_exports import parse_records
from creditloom.sources.csv_files import read_loan_csv
from creditloom.sources.schemas import LOAN_COLUMNS, NULL_TOKENS, RECORD_SCHEMA
from creditloom.sources.tables import read_loans, create_small_dataframe
from tests.support.plans import plan_of
from tests.support.tables import make_record, record_text

RECORDS_BY_VERDICT = {
    "skipped": [None, ""],
    "malformed": [
        "Total: 3",
        record_text(loan_id=1) + ",",
        record_text(loan_id=1)[:-1],
        record_text(loan_id=1, title='"open'),
        record_text(loan_id=1, title='in"si"de'),
        record_text(loan_id=1, title='"closed" '),
        record_text(loan_id=1, dti="x", title='"' + 'a""' * 50_000),
    ],
    "bad_number": [
        *(
            record_text(loan_id=1, dti=dti)
            for dti in ("13.5%", '"48,500"', "1e3", " 7", "7.", "nan", "9" * 400)
        ),
        *(record_text(loan_id=1, open_acc=count) for count in ("3.0", "+3", 2**31)),
        record_text(loan_id=2**63),
        record_text(dti="x"),
    ],
    "no_id": [record_text(), record_text(loan_id='"N/A"')],
    "accepted": [
        record_text(loan_id=-(2**63), open_acc=2**31 - 1, dti='"-0.5"'),
        record_text(loan_id=1, title="ends\\", loan_desc='"' + 'a"",\n' * 50_000 + '"'),
    ],
}


def parse(spark, texts, columns):
    rows = [make_record(index, text).values() for index, text in enumerate(texts)]
    return sorted(
        parse_records(
            create_small_dataframe(spark, rows, RECORD_SCHEMA), columns
        ).collect()
    )


def test_assigns_first_matching_verdict(spark):
    expected, texts = zip(
        *(
            (verdict, text)
            for verdict, texts in RECORDS_BY_VERDICT.items()
            for text in texts
        )
    )
    assert tuple(row.verdict for row in parse(spark, texts, [])) == expected


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text('",\n\r\\ a\x00\U0001f600'), min_size=40, max_size=60))
@example(texts=[*NULL_TOKENS, '"', '""', ",", '","', " NA"])
def test_strings_round_trip_through_standard_csv_writer(spark, texts):
    def to_csv_record(purpose: str, title: str) -> str:
        buffer = io.StringIO()
        csv.DictWriter(buffer, LOAN_COLUMNS).writerow(
            {"loan_id": 1, "purpose": purpose, "title": title}
        )
        return buffer.getvalue().removesuffix("\r\n")

    pairs = list(zip(texts, reversed(texts)))
    parsed_rows = parse(
        spark, [to_csv_record(*pair) for pair in pairs], ["purpose", "title"]
    )
    expected = [
        tuple(None if text in NULL_TOKENS else text for text in pair) for pair in pairs
    ]
    assert [(row.purpose, row.title) for row in parsed_rows] == expected


def test_loans_round_trip_through_csv(spark, odd_dir, tmp_path):
    loans = pq.read_table(Path(odd_dir, "loans.parquet")).sort_by("loan_id")
    with open(tmp_path / "loans.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, LOAN_COLUMNS, lineterminator="\n")
        writer.writeheader()
        writer.writerows(loans.to_pylist())
    import_loan_book(spark, str(tmp_path), output=str(tmp_path))
    imported_loans = read_loans(spark, str(tmp_path)).toArrow().sort_by("loan_id")
    assert imported_loans.schema == loans.schema
    assert imported_loans.to_pylist() == [
        {
            column: None if value in NULL_TOKENS or value != value else value
            for column, value in loan.items()
        }
        for loan in loans.to_pylist()
    ]


def test_import_infers_unknown_column_types_from_all_rows_and_generates_ids(
    spark, tmp_path
):
    lines = ["loan_amnt,count,rate,note,blank", *["5,1,2,3,"] * 2000, "6,NA,1e-3,x,n/a"]
    (tmp_path / "loans.csv").write_text("\n".join(lines))
    imported_df = import_loan_book(spark, str(tmp_path), multiline=False)
    assert [dtype for _, dtype in imported_df.dtypes] == [
        "bigint",
        "double",
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert imported_df.select("loan_id").distinct().count() == 2001


def test_reads_selected_columns_and_rejects_invalid_input(spark, tmp_path):
    path = tmp_path / "loans.csv"
    path.write_text("term,int_rate\n 36 months,13.5%\n")
    assert read_loan_csv(spark, str(path), ["term"]).collect() == [(" 36 months",)]
    with pytest.raises(PySparkException, match="13.5%"):
        read_loan_csv(spark, str(path)).collect()
    with pytest.raises(MissingColumnError, match="grade"):
        read_loan_csv(spark, str(path), ["grade"])
    with pytest.raises(MissingInputError, match="CSV file"):
        read_loan_csv(spark, f"{tmp_path}/absent.csv")


def test_single_pandas_csv_is_cast_and_written_in_parallel(spark, tmp_path):
    loans_pdf = pd.DataFrame(
        {
            "member_id": [20000000863, None] * 20,
            "open_acc": [None, 10] * 20,
            "place": range(40),
        }
    )
    loans_pdf.to_csv(tmp_path / "loans.csv", index=False)
    imported_df = import_loan_book(spark, str(tmp_path))
    assert sorted(imported_df.collect())[:2] == [
        (0, 20000000863, None, 0),
        (1, None, 10, 1),
    ]
    assert len(imported_df.inputFiles()) > 4


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_handles_block_boundaries_inside_quoted_fields(
    spark, configure, tmp_path, ending
):
    titles = [
        '5" disk',
        '"a, ""b""\n\nc"',
        '"\n"',
        '"' + "long,\n" * 150 + '"',
        "",
        '""',
        "é",
    ]
    lines = [
        "",
        "title,purpose",
        *(f"{title},{purpose}" for title in titles for purpose in titles),
        "",
        "last,line",
    ]
    path = tmp_path / "loans.csv"
    path.write_bytes("\n".join(lines).replace("\n", ending).encode())
    expected = spark.read.csv(
        str(path), header=True, escape='"', multiLine=True
    ).collect()
    configure({"spark.sql.files.maxPartitionBytes": "400"})
    loans_df = read_loan_csv(spark, str(path), id_column="loan_id")
    assert sorted(loans_df.collect()) == [
        (index, *row) for index, row in enumerate(expected)
    ]
    assert len(expected) == 50 and ("Scan csv" in plan_of(loans_df)) == (ending == "\r")


def test_skips_header_of_each_file_in_directory(spark, tmp_path):
    for name, text in {"a": 'title\n"x\ny"\n', "b": "title\n", "c": "title\nz"}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    assert sorted(
        dict(
            read_loan_csv(spark, str(tmp_path), id_column="loan_id").collect()
        ).values()
    ) == ["x\ny", "z"]
