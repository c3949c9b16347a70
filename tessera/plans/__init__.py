"""Named jobs over the job-market warehouse, one function (spark, root) -> DataFrame each, grouped by subject."""
