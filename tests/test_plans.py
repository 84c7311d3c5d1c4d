"""Plan properties the engine relies on at scale, read from ``explain()``:
column pruning and pushed filters at the scan, partial aggregation before
every shuffle, one scan where one is enough, and no join a report does not need."""

import contextlib
import io
import re

from sievekit.jobs import checks, files, layers, profile, quality, reports
from sievekit.operators.latest import latest_per_key
from sievekit.sources import tables


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def scans(text: str, table: str) -> list[str]:
    """ReadSchema lines of the scans of ``table``."""
    blocks = re.split(r"\n\(\d+\) ", text)
    return [
        next(line for line in b.splitlines() if line.startswith("ReadSchema"))
        for b in blocks
        if b.startswith("Scan parquet") and f"{table}.parquet" in b
    ]


def test_category_report_prunes_columns_pushes_filters_and_skips_the_join(spark, sf_small):
    text = plan(reports.revenue_by_category(spark, sf_small))
    (schema,) = scans(text, "shop_sales")
    assert set(re.findall(r"(\w+):", schema.split("<", 1)[1])) == {
        "customer_id", "category", "quantity", "total_amount"}
    assert "PushedFilters: [IsNotNull(customer_id)" in text
    assert "customer_versions" not in text and "Join" not in text
    assert "partial_sum" in text


def test_run_metrics_reads_the_sales_once(spark, sf_small):
    text = plan(profile.run_metrics(spark, sf_small))
    assert len(scans(text, "shop_sales")) == 1
    assert "partial_count" in text


def test_uniqueness_check_aggregates_partially_before_its_shuffle(spark, sf_small):
    text = plan(checks.check_unique(spark, sf_small), mode="simple")
    shuffle = text.index("Exchange hashpartitioning(sale_id")
    partial = text.index("functions=[partial_count(1)]", shuffle)
    assert partial > shuffle  # the tree lists the map side below the exchange


def test_latest_per_key_combines_map_side(spark, sf_small):
    text = plan(latest_per_key(tables.customer_versions(spark, sf_small)))
    assert "partial_max" in text and "Window" not in text


def test_quarantine_filter_reaches_the_scan(spark, sf_small):
    text = plan(quality.quarantine_sales(spark, sf_small))
    assert re.search(r"PushedFilters: \[Or\(IsNull\(customer_id\),LessThan\(total_amount", text)


def test_trusted_sales_scans_each_table_once(spark, sf_small):
    text = plan(quality.trusted_sales(spark, sf_small))
    assert len(scans(text, "shop_sales")) == 1
    assert len(scans(text, "customer_versions")) == 1


def test_line_parser_splits_each_line_once(spark, sf_small):
    text = plan(files.parse_sale_files(spark, sf_small))
    assert text.count("from_csv(") <= 2  # once in the physical plan, once in its detail


def test_header_verdicts_read_first_lines_only(spark, sf_small):
    text = plan(files.parse_sale_files(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(line_no,1\)", text)


def test_state_report_joins_one_row_per_customer(spark, sf_small):
    text = plan(reports.revenue_by_state(spark, sf_small), mode="simple")
    join = text.index("Join")
    assert re.search(r"HashAggregate\(keys=\[customer_id#\d+L\]", text[join:])


def test_report_refresh_reads_the_trusted_table_once(spark, sf_small):
    text = plan(layers.report_refresh(spark, sf_small), mode="simple")
    assert text.count("FileScan") == 1 and "partial_sum" in text
