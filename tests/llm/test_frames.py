from tests.comparison import collect_records
from tests.llm.corpus import table
from tillhouse.llm import frames


def test_broadcasts_only_tables_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 5)
    small, large = spark.range(5), spark.range(6)
    assert (
        frames.broadcast_if_small(small) is not small
        and frames.broadcast_if_small(large) is large
    )


def test_deduplicate_by_id_preserves_columns_of_any_name_and_type(spark):
    df = table(spark, [(1, "b"), (1, "a"), (None, "c")], "id long, text string")
    df = df.selectExpr("*", "map(text, 1) AS `odd.name`", "0 AS row")
    assert (
        collect_records(frames.deduplicate_by_id(df, "id", "text"))
        == collect_records(df)[1:2]
    )
