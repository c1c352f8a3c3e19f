import pytest

from fitloom.llm import queries, queries_sql
from tests.support import assert_table_equal, data_dir, run_sql

SQL_BY_REPORT = {
    queries.contamination_report: queries_sql.CONTAMINATION,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.repeated_line_report: queries_sql.REPEATED_LINES,
}


@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, report):
    assert_table_equal(
        report(spark, data_dir()).toArrow(), run_sql(SQL_BY_REPORT[report], data_dir())
    )
