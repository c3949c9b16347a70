"""Shared derivations over the job-market tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import latest_per_key

POSTING_COLUMNS = [
    "job_id", "company_id", "job_title_short", "job_title", "job_location", "job_work_from_home",
    "job_schedule_type", "salary_year_avg", "salary_currency", "job_posted_date", "job_details",
    "required_skills", "job_flags", "tenant_id", "source_system", "load_timestamp",
]


def current_postings(postings: DataFrame) -> DataFrame:
    """Per job_id the delivery with the latest ``load_timestamp``.

    Rows equal in (job_id, load_timestamp) are identical copies, so the order
    is total on everything that matters.
    """
    return latest_per_key(postings, "job_id", [F.col("load_timestamp").desc()])


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; replayed copies are identical, so any copy will do."""
    return events.dropDuplicates(["event_id"])


def utc_date(col: str):
    """Calendar date of a timestamp in the (pinned) UTC session zone."""
    return F.to_date(F.col(col))
