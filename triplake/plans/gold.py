"""Maintain the Gold table, a materialized daily summary of Silver."""

from triplake.reports.punctuality import build_daily_summary
from triplake.sources.files import Day
from triplake.sources.lake import Lake


def refresh_gold(lake: Lake) -> set[Day]:
    """Recompute the summary for the dates that changed in Silver, and return those dates.

    Silver writers record a version for each date they modify. Comparing these with the versions
    last summarized detects changes from any job, even after an interrupted refresh.
    """
    silver_versions = lake.silver.versions()
    gold_versions = lake.summarized_dates.read()
    stale_days = {
        day
        for day in silver_versions | gold_versions
        if silver_versions.get(day) != gold_versions.get(day)
    }
    lake.gold.prepare()
    stale_days |= lake.gold.stored_days() - silver_versions.keys()
    if stale_days:
        lake.gold.overwrite_days(
            build_daily_summary(lake.silver.read_pinned(stale_days)), stale_days
        )
        lake.summarized_dates.write(silver_versions)
    return stale_days
