"""The stored tables after all uploads, in DuckDB, for reports stated in SQL."""

from __future__ import annotations

import duckdb
import pandas as pd

from registrar.schema import TABLES
from tests import upload_reference as ref


def imported_database(folder: str) -> duckdb.DuckDBPyConnection:
    """The five tables as plain Python imports them."""
    con = duckdb.connect()
    for table, spec in TABLES.items():
        frame = pd.DataFrame(ref.imported(folder, table), columns=spec.columns).astype(object).where(lambda f: f.notna(), None)
        con.register("frame", frame)
        columns = ", ".join(f'CAST("{f.name}" AS {f.dataType.simpleString()}) AS {f.name}' for f in spec.schema.fields)
        con.execute(f"CREATE TABLE {table} AS SELECT {columns} FROM frame")
        con.unregister("frame")
    return con
