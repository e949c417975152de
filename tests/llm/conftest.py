import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(study):
    """Load the sample corpus as a mapping from table name to rows sorted by ID."""
    table_names = ("documents", "labels", "benchmark", "pages")
    tables = {name: pq.read_table(f"{study}/{name}.parquet") for name in table_names}
    return {
        name: table.sort_by(table.column_names[0]).to_pylist()
        for name, table in tables.items()
    }
