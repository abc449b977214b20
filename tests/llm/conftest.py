import pytest


@pytest.fixture()
def table(spark):
    """Build a table from rows and a schema, spread over several partitions."""
    def build(rows, schema, partitions=3):
        return spark.createDataFrame(rows, schema).repartition(partitions)
    return build


#: Texts made up for the tests: missing, empty, blank, repeated and very long ones.
ODD_TEXTS = [None, "", " \t\n", "one", "one", "a b", "\x00 é x", "line\n\nline", "w " * 30_000, "same text here " * 40]


@pytest.fixture()
def odd_documents(table):
    """Documents with odd texts, missing and repeated ids, and a column that steps use inside."""
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "one", None), (3, "one", "x")]
    return table(rows, "doc_id long, text string, line string")


@pytest.fixture()
def no_documents(table):
    return table([], "doc_id long, text string, line string")
