import pytest

from tests.llm.texts import DOCUMENT_SCHEMA


@pytest.fixture
def documents(table):
    """Build a documents DataFrame from texts (with IDs from 0) or ``(doc_id, text)`` tuples."""

    def create_df(*rows):
        pairs = [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ]
        return table(DOCUMENT_SCHEMA, *pairs)

    return create_df
