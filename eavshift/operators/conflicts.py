"""Where a profile's legacy rows disagree, and which value the merge keeps.

The history is collapsed per legacy user before it meets the ID map, so a
legacy user with a large share of all rows leaves one row per distinct value
(or per field) before any join, and each profile's groups stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavshift.functions.columns import latest


def conflicting_values(decoded: DataFrame, matched: DataFrame) -> DataFrame:
    """Per (profile_id, attribute) with two or more distinct non-null values: the count and the kept value.

    ``decoded``: legacy_id, attribute, value, seq (distinct rows, any user).
    The kept value is that of the row with the highest (legacy_id, seq).
    """
    per_value = (
        decoded.where(F.col("value").isNotNull())
        .groupBy("legacy_id", "attribute", "value")
        .agg(F.max("seq").alias("seq"))
    )
    per_profile_value = (
        per_value.join(matched, "legacy_id")
        .groupBy("profile_id", "attribute", "value")
        .agg(F.max(F.struct("legacy_id", "seq")).alias("_at"))
    )
    return (
        per_profile_value.groupBy("profile_id", "attribute")
        .agg(F.count(F.lit(1)).alias("distinct_values"), F.max_by("value", "_at").alias("chosen"))
        .where(F.col("distinct_values") >= 2)
        .select("profile_id", "attribute", F.col("distinct_values").cast("bigint"), "chosen")
    )


def title_conflicts(attributes: DataFrame, matched: DataFrame, first: int = 1, second: int = 5006) -> DataFrame:
    """Profiles whose latest non-null values from the two title field ids both exist and differ.

    ``chosen`` is the later of the two by (legacy_id, seq), the one a
    sequential replay would leave.
    """
    rows = attributes.where(
        F.col("legacy_id").isNotNull() & F.col("value").isNotNull() & F.col("fieldid").isin(first, second)
    ).select("legacy_id", "fieldid", "value", "seq")
    per_user = rows.groupBy("legacy_id", "fieldid").agg(
        latest("value", ["seq"]).alias("value"), F.max("seq").alias("seq")
    )
    per_profile = per_user.join(matched, "legacy_id").groupBy("profile_id").agg(
        latest("value", ["legacy_id", "seq"], F.col("fieldid") == F.lit(first)).alias("title_1"),
        latest("value", ["legacy_id", "seq"], F.col("fieldid") == F.lit(second)).alias("title_5006"),
        latest("value", ["legacy_id", "seq"]).alias("chosen"),
    )
    return per_profile.where(
        F.col("title_1").isNotNull() & F.col("title_5006").isNotNull() & (F.col("title_1") != F.col("title_5006"))
    ).select("profile_id", "title_1", "title_5006", "chosen")
