"""Shared document fixture for the corpus operator tests."""

import pytest

from tests.llm.corpus import generate_edge_case_documents, add_edge_case_ids


@pytest.fixture(scope="session")
def docs() -> list[tuple]:
    return add_edge_case_ids(generate_edge_case_documents())
