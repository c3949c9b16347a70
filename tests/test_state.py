"""Jobs that continue where their last run stopped."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import bag
from tessera.plans import changes
from tessera.session import fresh_path
from tessera.sources.tables import Tables


def _growing(spark, root, name: str, time: str, until: str) -> str:
    """A folder whose table holds only rows up to a time, as a first run would find it."""
    folder = fresh_path(spark, "state_tests")
    t = Tables(spark, root)
    getattr(t, name).where(F.col(time) <= F.lit(until).cast("timestamp")).write.parquet(f"{folder}/{name}.parquet")
    if name != "posting_changes":
        t.job_postings.write.parquet(f"{folder}/job_postings.parquet")
    return folder


def test_extract_continues_from_the_stored_mark(spark, root):
    state = fresh_path(spark, "state_tests")
    early = _growing(spark, root, "posting_changes", "changed_at", "2024-11-15")
    first = changes.incremental_extract_changes(spark, early, state_dir=state).drop("new_mark").collect()
    second = changes.incremental_extract_changes(spark, root, state_dir=state).drop("new_mark").collect()
    whole = changes.incremental_extract_changes(spark, root).drop("new_mark").collect()
    assert first and second and bag(first + second) == bag(whole)
    assert changes.incremental_extract_changes(spark, root, state_dir=state).count() == 0


def test_versions_are_numbered(spark, root):
    state = fresh_path(spark, "state_tests")
    early = _growing(spark, root, "posting_changes", "changed_at", "2024-11-15")
    for folder in (early, root, root):
        changes.posting_changes_fingerprint(spark, folder, state_dir=state)
    log = spark.read.parquet(f"{state}/runs").orderBy("run").collect()
    assert [r.run for r in log] == [1, 2, 3] and log[0].content_hash != log[1].content_hash == log[2].content_hash


def test_outbox_publishes_once_and_purges(spark, root):
    state = fresh_path(spark, "state_tests")
    first = changes.outbox_publish_batch(spark, root, as_of="2024-11-01 00:00:00", state_dir=state).collect()
    second = changes.outbox_publish_batch(spark, root, as_of="2024-12-01 00:00:00", state_dir=state).collect()
    ids = [r.change_id for r in first + second]
    assert first and second and len(ids) == len(set(ids))
    box = changes.JobState(spark, "outbox_publish_batch", state).earlier("outbox")
    kept = {r.change_id for r in box.collect()}
    assert {r.change_id for r in second} <= kept and not kept & {r.change_id for r in first}
