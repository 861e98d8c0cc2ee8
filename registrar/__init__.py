"""Academic-records analytics on Spark.

Departments own classes, classes hold students, and students receive one grade
per subject.  The package turns those five keyed tables, plus the raw CSV
uploads and delete requests that change them, into lazy Spark DataFrames:
reports (scholarships, rankings, failure rates, academic warnings), keyed
imports and deletes, audits, batch and streaming change application, and a few
statistical models.  Everything runs as Spark jobs; nothing is collected to the
driver unless a caller asks for it.
"""

from registrar.schema import TABLES, TableSpec
from registrar.sources.tables import AcademicTables

__all__ = ["AcademicTables", "TABLES", "TableSpec"]
