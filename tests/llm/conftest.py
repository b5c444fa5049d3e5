from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> list[tuple[int, str]]:
    """Return (doc_id, text) for every document in ``corpus_dir``."""
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    ]
