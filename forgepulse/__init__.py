"""forgepulse: project-health analytics over code-hosting activity, built on Spark.

Commit, pull request and issue JSON lands in append-only raw tables; the
library reduces them to the latest typed record per entity and derives a
contributor dimension, transaction facts and health metrics (issue
resolution, merge cycle time, contributor concentration), plus the loaders,
data-quality checks and maintenance jobs around them.
"""

__all__ = ["params", "schemas", "session"]
