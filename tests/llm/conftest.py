from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(data_root) -> list[str]:
    return pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
