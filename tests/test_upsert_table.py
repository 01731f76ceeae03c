"""Reading upsert tables: newest row per key, without a shuffle while there is one write."""

from tickframe.plans.tables import UpsertTable


def test_table_written_once_is_read_without_a_shuffle(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "table"), ["id"])
    table.upsert(spark.createDataFrame([(1, "a", False), (2, "b", True), (3, "c", None)], "id int, name string, gone boolean"), deleted_col="gone")
    assert sorted(map(tuple, table.current().collect())) == [(1, "a"), (3, "c")]
    assert "Exchange" not in table.current()._jdf.queryExecution().executedPlan().toString()
    table.upsert(spark.createDataFrame([(1, "d"), (2, "e")], "id int, name string"))
    assert sorted(map(tuple, table.current().collect())) == [(1, "d"), (2, "e"), (3, "c")]
