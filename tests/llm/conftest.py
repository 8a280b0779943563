import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import documents
from tripline.llm.jaccard_join import _open_members


@pytest.fixture(scope="session")
def corpus_dir(company_logs):
    """Path to the sample log directory, which also contains a thousand documents and some web pages."""
    return company_logs


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir):
    """The sample documents as ``(doc_id, text)`` tuples."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture
def n_open_members(monkeypatch):
    """Record the number of members in open buckets for each Jaccard join pass during the test."""
    member_counts = []

    def open_members_spy(*args):
        members, n_buckets = _open_members(*args)
        member_counts.append(members.count())
        return members, n_buckets

    monkeypatch.setattr("tripline.llm.jaccard_join._open_members", open_members_spy)
    return member_counts
