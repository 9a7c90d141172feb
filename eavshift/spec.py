"""The declarative description of an EAV-to-wide migration.

A migration is driven by one :class:`MigrationSpec`: which column is the target
key, which target columns are filled from which legacy attribute names, which
are carried over from the stored record and which are always reset. The legacy
profile migration is the default spec, :data:`PROFILE_SPEC`; every operator in
the package takes the spec as a parameter so the same code serves any EAV
source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The twenty columns of the wide profile record, in record order.
PROFILE_COLUMNS: tuple[str, ...] = (
    "biography", "creationdate", "lastupdated", "relationshipstatus", "username",
    "hometown", "firstname", "timezone", "currentcity", "userid",
    "lastname", "birthdate", "homecountry", "title", "currentcountry",
    "terms", "gender", "imageurl", "homeaddress", "location",
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.BooleanType() if c == "terms" else T.StringType(), True)
        for c in PROFILE_COLUMNS
    ]
)

# The legacy field dictionary: numeric field id and the attribute name it
# decodes to. Ids 1 and 5006 both decode to 'title'.
LEGACY_FIELDS: tuple[tuple[int, str], ...] = (
    (1, "title"), (2, "department"), (3, "address"), (4, "phonenumber"),
    (5, "homephonenumber"), (6, "mobile"), (7, "hiredate"), (8, "biography"),
    (9, "expertise"), (10, "alternateemail"), (11, "homeaddress"), (12, "location"),
    (5001, "gender"), (5002, "birthdate"), (5006, "title"), (5009, "country"),
    (5010, "hobbies_interest"), (5012, "relationshipstatus"), (5015, "company"),
    (5018, "counter"), (5019, "jobtitle"), (5020, "education"),
)

# The 21 distinct legacy attribute names, in dictionary order.
LEGACY_ATTRIBUTES: tuple[str, ...] = tuple(dict.fromkeys(name for _, name in LEGACY_FIELDS))


@dataclass(frozen=True)
class MigrationSpec:
    """What to migrate and how each target column is filled.

    ``routes`` maps a target column to the attribute name that fills it; one
    name may fill several columns. ``carried`` columns keep the stored value,
    ``reset`` columns are always written as null. ``required`` columns must be
    non-null in the target (reported, not enforced).
    """

    columns: tuple[str, ...] = PROFILE_COLUMNS
    schema: T.StructType = PROFILE_SCHEMA
    key: str = "userid"
    routes: dict[str, str] = field(
        default_factory=lambda: {
            "biography": "biography",
            "relationshipstatus": "relationshipstatus",
            "birthdate": "birthdate",
            "homecountry": "country",
            "title": "title",
            "currentcountry": "country",
            "gender": "gender",
            "homeaddress": "homeaddress",
            "location": "location",
        }
    )
    carried: tuple[str, ...] = (
        "creationdate", "lastupdated", "username", "firstname", "lastname", "terms",
    )
    reset: tuple[str, ...] = ("hometown", "timezone", "currentcity", "imageurl")
    required: tuple[str, ...] = ("creationdate", "lastupdated", "username", "terms")

    @property
    def routed_names(self) -> tuple[str, ...]:
        """Distinct attribute names that reach the target, in the pivot's order."""
        order = ("biography", "relationshipstatus", "birthdate", "country",
                 "title", "gender", "homeaddress", "location")
        names = list(dict.fromkeys(self.routes.values()))
        known = [n for n in order if n in names]
        return tuple(known + [n for n in names if n not in known])

    def column_type(self, name: str) -> T.DataType:
        return self.schema[name].dataType


PROFILE_SPEC = MigrationSpec()
