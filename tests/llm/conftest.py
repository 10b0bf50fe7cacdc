import pyarrow.parquet as pq
import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpus.with_extra_columns(
        corpus.create_docs_df(spark, corpus.EDGE_CASE_DOCS)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.create_docs_df(spark, [])


@pytest.fixture(scope="session")
def sample(sample_dir) -> list[corpus.Doc]:
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=list(corpus.Doc._fields)
    )
    return [corpus.Doc(**row) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def sample_items(sample_dir) -> list[tuple[int, str]]:
    rows = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    return [(row["item_id"], row["text"]) for row in rows]


@pytest.fixture
def steps_after_scan(session_settings):
    """Return a function listing the physical plan nodes above a DataFrame's leftmost scan.

    Automatic broadcast joins are disabled so that the plan reflects large inputs.
    """
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_plan_nodes(df) -> list[str]:
        node = df._jdf.queryExecution().executedPlan().executedPlan()
        names = []
        while node.children().nonEmpty():
            names.append(node.nodeName())
            node = node.children().head()
        return names[::-1]

    return get_plan_nodes
