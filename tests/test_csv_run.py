"""The quality run over a folder of CSV files."""

from sievekit.plans.file_run import rejected_path, run_csv_folder
from sievekit.schemas import SALES_FILE_COLUMNS
from sievekit.settings import new_work_dir
from sievekit.sources.csv import read_csv, write_csv
from sievekit.sources.lines import numbered, text_lines
from tests.rows import customer, customers_df
from tests.test_plans import plan


def test_folder_with_a_bad_header_and_a_bad_number(spark, tmp_path):
    good = "{},7,Lamp,home,1,5.00,5.00,card,approved,2026-01-01"
    header = ",".join(SALES_FILE_COLUMNS)
    swapped = ",".join(reversed(SALES_FILE_COLUMNS))
    files = {
        "good.csv": [header, good.format(1), "", good.format(2), good.format(5)],
        "swapped.csv": [swapped, good.format(3)],
        "number.csv": [header, good.format("four")],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n", newline="")
    root = new_work_dir(spark, "csv_run")
    result = run_csv_folder(spark, str(tmp_path), customers_df(spark, [customer(7)]), root)
    assert result.published and result.record["rejections_by_reason"] == {"malformed row": 1}
    assert sorted(r.sale_id for r in spark.read.parquet(result.trusted_path).collect()) == [1, 2, 5]
    assert [r.line.strip() for r in spark.read.parquet(result.quarantine_path).collect()] == [good.format("four")]
    assert [r.file_name.rsplit("/")[-1] for r in spark.read.parquet(rejected_path(root)).collect()] == ["swapped.csv"]


def test_lines_of_split_files_are_numbered_through(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("".join(f"{name}{i}\n" for i in range(1, 2001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = numbered(text_lines(spark.read, str(tmp_path)), new_work_dir(spark, "lines")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.line, r.line_no) for r in rows) == sorted((f"{n}{i}", i) for n in "ab" for i in range(1, 2001))


def test_numbered_lines_are_joined_once_for_all_readers(spark, tmp_path):
    (tmp_path / "a").write_text("x\ny\n")
    rows = numbered(text_lines(spark.read, str(tmp_path)), new_work_dir(spark, "lines"))
    assert "Join" not in plan(rows) and [r.line_no for r in rows.orderBy("line_no").collect()] == [1, 2]


def test_text_with_line_breaks_is_one_row(spark, tmp_path):
    df = spark.createDataFrame([(1, "two\nlines"), (2, "")], "n int, note string")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), df.schema, multiline=True).collect())) == [(1, "two\nlines"), (2, "")]
