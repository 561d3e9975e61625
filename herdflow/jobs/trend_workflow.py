"""Batch workflow that fits trends to the stored streaming output."""

from pyspark.sql import DataFrame

from herdflow.folders import Folder
from herdflow.operators.reports import get_latest_reports
from herdflow.operators.trends import filter_consistent_reports, fit_report_trends
from herdflow.operators.windows import WINDOW_REPORT_SCHEMA
from herdflow.sources.logs import SnapshotTable

TRENDS_SCHEMA = """
    tenant_id string, dev_id string, measure string, windows bigint, mean_value double,
    stddev_value double, slope_per_day double, r2 double"""


class TrendWorkflow:
    """Collects and cleans published reports, then fits and stores standardized trends."""

    def __init__(self, folder: Folder):
        self.history = SnapshotTable(folder / "history", WINDOW_REPORT_SCHEMA)
        self.results = SnapshotTable(folder / "results", TRENDS_SCHEMA)

    def run(self, report_messages: DataFrame, profiles: DataFrame) -> DataFrame:
        """Run all stages and return the trends, overwriting the previous run's tables."""
        self.history.write(get_latest_reports(report_messages, profiles))
        self.results.write(
            fit_report_trends(filter_consistent_reports(self.history.read()))
        )
        return self.results.read()
