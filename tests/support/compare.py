"""Compare a DataFrame with expected rows."""

import pytest


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_rows(df, expected, ignore=()):
    """Assert that ``df`` contains exactly the expected rows, in any order. Extra keys in expected rows are ignored."""
    columns = [name for name in df.columns if name not in ignore]
    double_columns = {name for name, dtype in df.dtypes if dtype == "double"}
    sort_columns = sorted(columns, key=double_columns.__contains__)

    def project_and_sort(rows):
        projected = [{name: row[name] for name in columns} for row in rows]
        return sorted(
            projected,
            key=lambda row: [
                (row[name] is not None, row[name]) for name in sort_columns
            ],
        )

    actual_rows = project_and_sort(collect_rows(df))
    expected_rows = project_and_sort(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx = {
                name: pytest.approx(expected_row[name], rel=1e-9)
                for name in double_columns & set(columns)
            }
            assert actual_row == expected_row | approx
    assert len(actual_rows) == len(expected_rows)


def assert_unique_text(df, column):
    values = df.select(column).toArrow()[column].to_pylist()
    assert all(values) and len(set(values)) == len(values)


def get_final_plan(df):
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df):
    """Return the column names of all exchanges in the final plan. Cached tables are treated as sources."""

    def collect_exchange_columns(node):
        if node.nodeName().endswith("QueryStage"):
            return collect_exchange_columns(node.plan())
        columns = (
            node.schema().fieldNames() if node.nodeName().endswith("Exchange") else []
        )
        return set(columns).union(
            *(
                collect_exchange_columns(node.children().apply(i))
                for i in range(node.children().size())
            )
        )

    df.collect()
    return collect_exchange_columns(
        df._jdf.queryExecution().executedPlan().executedPlan()
    )
