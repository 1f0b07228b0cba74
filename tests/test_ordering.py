import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.support.compare import assert_rows, collect_rows
from tests.support.expected import group_rows
from threadmill.operators.ordering import SLICE, OrderedGroups, top


@pytest.fixture
def skewed(spark):
    """Return rows where a third share a hot key and a third have a null key. ``rare`` is null across whole slices."""
    return spark.range(6000, numPartitions=5).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE concat('g', id % 500) END AS name",
        "element_at(array(NULL, 'a', '￮', '😀'), int(pmod(hash(id), 4)) + 1) AS file",
        "id",
        "IF(id % 701 = 0, id, NULL) AS rare",
    )


@pytest.mark.parametrize("group", [["name"], []])
def test_scan_matches_sequential_reference(skewed, group):
    expected = []
    for rows in group_rows(collect_rows(skewed), *group).values():
        rows.sort(key=lambda row: (row["file"] or "", row["id"]))
        non_nulls, total = [
            (index, row["rare"])
            for index, row in enumerate(rows)
            if row["rare"] is not None
        ], 0
        for index, row in enumerate(rows):
            before = next(
                (value for i, value in reversed(non_nulls) if i < index), None
            )
            after = next((value for i, value in non_nulls if i > index), None)
            expected.append(row | {"total": total, "before": before, "after": after})
            total += row["id"]
    result_df = OrderedGroups(skewed, group, ["file", "id"]).scan(
        sum_before={"total": col("id")},
        last_before={"before": col("rare")},
        first_after={"after": col("rare")},
    )
    assert_rows(result_df, expected)


def test_slice_sizes_are_bounded_under_skew(skewed):
    slice_sizes_df = (
        OrderedGroups(skewed, ["name"], ["file", "id"])
        .sliced()
        .groupBy("name", SLICE)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 6000 / 8


def test_only_heavy_groups_are_sliced(skewed):
    light, heavy = OrderedGroups(skewed, ["name"], ["id"]).light_and_heavy()
    assert {row.name for row in heavy.rows.collect()} == {"hot", None}
    assert light.rows.count() == 2000


def test_top_ranks_start_at_one(spark):
    assert sorted(top(spark.range(100), 2, [desc("id")], "rank").collect()) == [
        (98, 2),
        (99, 1),
    ]
