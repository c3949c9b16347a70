"""The warehouse's data dictionary: what every column of every table means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import Tables, describe_tables

#: Column descriptions per table, in column order.
DESCRIPTIONS = {
    "job_postings": {
        "job_id": "Posting; repeats for every delivery of it.",
        "company_id": "Company that posted the job.",
        "job_title_short": "Canonical job title.",
        "job_title": "Job title as written by the company.",
        "job_location": "Place of work as written, mostly city and state.",
        "job_work_from_home": "Whether the job can be done from home; missing if not stated.",
        "job_schedule_type": "Working hours, such as full-time or contractor.",
        "salary_year_avg": "Mean yearly salary in salary_currency.",
        "salary_currency": "ISO code of the salary's currency.",
        "job_posted_date": "Day on which the job was posted.",
        "job_details": "JSON object with seniority, remote policy, benefits and requirements.",
        "required_skills": "Skills the posting asks for, each with its level.",
        "job_flags": "Bit set: 1 health insurance, 2 no degree needed, 4 visa sponsored, 8 urgent.",
        "tenant_id": "Tenant that owns the row.",
        "source_system": "System that delivered the row.",
        "load_timestamp": "Time at which the row was loaded (UTC); the latest row of a posting is current.",
    },
    "companies": {
        "company_id": "Company.",
        "name": "Company name as given.",
        "industry": "Industry of the company.",
        "hq_country": "Country of the head office.",
        "size_band": "Range of the number of employees.",
        "parent_company_id": "Company that owns this one; missing if none does.",
        "founded_year": "Year in which the company was founded.",
        "updated_at": "Time of the last change to the row (UTC).",
    },
    "skills": {
        "skill_id": "Skill.",
        "skills": "Name of the skill.",
        "type": "Kind of skill, such as programming, cloud or databases.",
    },
    "job_skills": {
        "job_id": "Posting in which the tagger found the skill.",
        "skill_id": "Skill that was found.",
        "confidence": "How sure the tagger is, from 0 to 1.",
        "tagged_at": "Time at which the tagger ran (UTC).",
    },
    "candidate_events": {
        "event_id": "Event; replayed copies repeat it.",
        "candidate_id": "Candidate who acted.",
        "job_id": "Posting the event is about; missing for searches.",
        "event_type": "What happened: view, save, apply, interview, offer, hire, withdraw or search.",
        "event_timestamp": "Time at which it happened (UTC).",
        "received_at": "Time at which the event arrived (UTC).",
        "device": "Kind of device used.",
        "props": "JSON object with further properties, such as the search text.",
        "stream_partition": "Partition of the event log.",
        "stream_offset": "Position in the log partition.",
    },
    "posting_changes": {
        "change_id": "Change.",
        "job_id": "Posting that changed.",
        "operation_type": "Kind of change: I insert, U update, D delete.",
        "changed_at": "Time at which the source recorded the change (UTC).",
        "effective_date": "Day from which the change is true.",
        "job_title_short": "Canonical job title after the change; missing means no new value.",
        "salary_year_avg": "Mean yearly salary after the change; missing means no new value.",
        "job_location": "Place of work after the change; missing means no new value.",
        "job_work_from_home": "Whether the job can be done from home after the change; missing means no new value.",
        "source_lsn": "Position in the source's log, which orders changes of equal time.",
    },
    "staging_postings": {
        "job_id": "Posting as text, not yet checked.",
        "company_name": "Company name as text.",
        "job_title_short": "Job title as text.",
        "salary_year_avg": "Yearly salary as text, not yet checked.",
        "job_work_from_home": "Whether the job can be done from home, in many spellings.",
        "job_posted_date": "Posting date as text, in several formats.",
        "job_location": "Place of work as text.",
        "_load_id": "Load that landed the line.",
        "_line_number": "Line of the landed file.",
        "extracted_at": "Time at which the line was extracted (UTC).",
    },
    "landing_payloads": {
        "_load_id": "Load that landed the payload.",
        "source_name": "Feed that sent it.",
        "schema_version": "Version of the feed's format.",
        "raw_payload": "JSON text as sent.",
        "extracted_at": "Time at which the payload was extracted (UTC).",
    },
    "employees": {
        "employee_id": "Employee.",
        "name": "Full name.",
        "email": "Email address as entered.",
        "phone": "Phone number as entered.",
        "manager_id": "Employee this one reports to; missing at the top.",
        "department_id": "Department.",
        "department_name": "Name of the department.",
        "salary": "Yearly salary in US dollars.",
        "hire_date": "First day of work.",
        "region": "Sales region the employee works in.",
    },
    "job_features": {
        "job_id": "Posting the feature describes.",
        "feature_name": "Feature: views_7d, apply_rate_7d, salary_zscore or company_rating.",
        "feature_value": "Value of the feature, in the feature's own unit.",
        "feature_computed_at": "Time at which the value was computed (UTC).",
        "feature_valid_from": "Time from which the value may be used (UTC).",
        "feature_ttl_hours": "Hours after computation at which the value expires.",
    },
    "fx_rates": {
        "currency_code": "ISO code of the currency.",
        "rate_date": "Day of the rate; weekdays only.",
        "usd_per_unit": "US dollars for one unit of the currency.",
    },
    "query_history": {
        "query_id": "Query.",
        "user_name": "User who ran it.",
        "pipeline_name": "Pipeline that ran it; missing for ad-hoc queries.",
        "warehouse": "Compute warehouse it ran on.",
        "started_at": "Start time (UTC).",
        "ended_at": "End time (UTC); missing while it runs.",
        "status": "State: SUCCESS, FAILED, CANCELLED or RUNNING.",
        "bytes_scanned": "Bytes read from storage.",
        "rows_produced": "Rows returned or written.",
        "credits_used": "Cost in warehouse credits.",
        "source_tables": "Tables it read.",
        "target_table": "Table it wrote; missing for ad-hoc queries.",
        "query_text": "SQL text.",
    },
    "job_progression": {
        "move_id": "Career move.",
        "candidate_id": "Candidate who moved.",
        "from_job_title": "Job title before the move; missing for a first job.",
        "to_job_title": "Job title after the move.",
        "moved_on": "Day of the move.",
    },
}


def described(table: DataFrame, descriptions: dict[str, str]) -> DataFrame:
    """The table with each description stored as its column's comment."""
    return table.select(*[F.col(f.name).alias(f.name, metadata={**f.metadata, "comment": descriptions.get(f.name, f"Column {f.name}.")}) for f in table.schema.fields])


def missing_counts(table: DataFrame, name: str) -> DataFrame:
    """Rows of a table, and per column those without a value, from one scan."""
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(table.columns)])
    cells = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(f"_{i}").alias("null_rows")) for i in range(len(table.columns))]))
    return counts.select(F.lit(name).alias("table_name"), "rows", cells.alias("_c")).select("table_name", "rows", "_c.*")


def warehouse_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every warehouse table with its type, its meaning and how often it is missing.

    Each table is also left in the session as a view ``described_<table>``, whose DESCRIBE shows the meanings.
    """
    t = Tables(spark, root)
    tables = {name: described(getattr(t, name), texts) for name, texts in DESCRIPTIONS.items()}
    counts = None
    for name, table in tables.items():
        table.createOrReplaceTempView(f"described_{name}")
        found = missing_counts(table, name)
        counts = found if counts is None else counts.unionByName(found)
    columns = describe_tables(spark, tables).withColumnRenamed("comment", "description")
    return columns.join(counts, ["table_name", "position"]).select("table_name", "column_name", "position", "data_type", "rows", "null_rows", "description")
