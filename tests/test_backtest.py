"""Tests for the broadcast budget used by the weekly backtest."""

from hivegauge.operators import skew
from tests.support import assert_same_rows, session_settings


def test_lookup_over_broadcast_budget_uses_shuffled_hash_join(spark, capsys):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 500, 1)) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS x")
    with session_settings(spark, {skew.BROADCAST_BYTES: "10000", skew.TASK_ROWS: "20"}):
        with skew.sharing_broadcasts(4):
            joined_df = skew.lookup_join(df, lookup_df, ["key"], ["id"])
    joined_df.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
    assert_same_rows(joined_df.toArrow(), df.join(lookup_df, "key", "left").toArrow())
