"""End-to-end pipeline from raw requests to punctuality KPIs."""

from pyspark.sql import DataFrame

from triplake.plans.ingest import ingest
from triplake.plans.load import DEFAULT_SETTINGS, LoadSettings, run_full_load
from triplake.reports.punctuality import kpis
from triplake.sources.lake import Lake
from triplake.sources.reader import SilverReader


def run_end_to_end(
    lake: Lake,
    requests: DataFrame | None = None,
    *,
    batch_id: str | None = None,
    only_query: bool = False,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest requests, load and refresh the Silver table, and return its KPIs.

    Without `requests`, ingestion is skipped and existing Bronze data is reprocessed. With
    `only_query`, nothing is written. A failed stage raises, so later stages do not run. If there
    are no valid events, the table is created empty and the KPIs are zero or null.
    """
    if not only_query:
        if requests is not None:
            ingest(requests, lake, batch_id)
        run_full_load(lake, settings)
        lake.silver.prepare()
    return kpis(SilverReader(lake.silver).trips(refresh=True))
