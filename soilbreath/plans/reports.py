"""Parse the lines of exported reports into a single long-format table."""

from pyspark.sql import DataFrame

from soilbreath.operators.reports import parse_reports, report_layouts
from soilbreath.scale.scratch import materialize_lookup


def read_report_lines(lines: DataFrame) -> DataFrame:
    """Parse report lines (`report_id`, `line_no`, `line_text`) into one row per line and gas."""
    return parse_reports(lines, materialize_lookup(report_layouts(lines)))
