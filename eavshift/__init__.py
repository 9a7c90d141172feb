"""eavshift: set-based migration of entity-attribute-value records into a wide table.

The package reads an ID map, legacy attribute rows and an existing wide table,
matches legacy ids to current records, decodes field ids, pivots attributes into
columns under deterministic conflict rules and upserts the result with resumable
progress, all as Spark DataFrame jobs.
"""

from eavshift.spec import PROFILE_SPEC, MigrationSpec

__all__ = ["PROFILE_SPEC", "MigrationSpec"]
