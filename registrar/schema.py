"""Declared schemas and keys of the stored tables and of the landing tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its columns in CSV order and its primary key."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.key]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, F = T.StringType(), T.IntegerType(), T.FloatType()

DEPARTMENTS = TableSpec(
    "departments", _struct(("iddepartment", S), ("namedepartment", S)), ("iddepartment",)
)
CLASSES = TableSpec(
    "classes", _struct(("idclass", S), ("nameclass", S), ("iddepartment", S)), ("idclass",)
)
STUDENTS = TableSpec(
    "students",
    _struct(
        ("idstudent", S), ("namestudent", S), ("phonenumber", S), ("address", S), ("idclass", S)
    ),
    ("idstudent",),
)
SUBJECTS = TableSpec(
    "subjects", _struct(("idsubject", S), ("namesubject", S), ("credit", I)), ("idsubject",)
)
GRADES = TableSpec(
    "grades",
    _struct(("idstudent", S), ("idsubject", S), ("term", I), ("grade", F)),
    ("idstudent", "idsubject"),
)

# The five keyed tables, in the order a full load writes them (parents first).
TABLES: dict[str, TableSpec] = {
    t.name: t for t in (DEPARTMENTS, CLASSES, STUDENTS, SUBJECTS, GRADES)
}

UPLOAD_LINES = _struct(
    ("file_name", S), ("line_no", I), ("received_at", T.TimestampType()), ("line", S)
)
DELETIONS = _struct(
    ("request_id", T.LongType()),
    ("requested_at", T.TimestampType()),
    ("target_table", S),
    ("first_key", S),
    ("second_key", S),
)
# The older wide grade layout: names copied in, no term.
LEGACY_GRADES = _struct(
    ("idstudent", S), ("namestudent", S), ("idsubject", S), ("namesubject", S), ("grade", F)
)
PREREQUISITES = _struct(("idsubject", S), ("idprerequisite", S))
UPLOAD_FILES = _struct(("file_name", S), ("username", S), ("source_system", S))
DELETION_USERS = _struct(("request_id", T.LongType()), ("username", S))

# Tables that lie beside the keyed ones: raw input, and who or what it refers to.
LANDING_TABLES: dict[str, T.StructType] = {
    "upload_lines": UPLOAD_LINES,
    "deletions": DELETIONS,
    "legacy_grades": LEGACY_GRADES,
    "prerequisites": PREREQUISITES,
    "upload_files": UPLOAD_FILES,
    "deletion_users": DELETION_USERS,
}
