import pytest

from paintflow.llm.selection import broadcast_if_small
from tests.builders import with_settings
from tests.compare import physical_plan


@pytest.mark.parametrize(("most", "is_broadcast"), [(3, True), (2, False)])
def test_broadcast_threshold_changes_join_strategy_but_not_result(
    spark, most, is_broadcast
):
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined = session.range(10).join(
        broadcast_if_small(session.range(3), most), "id", "left_semi"
    )
    assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast
    assert sorted(row.id for row in joined.collect()) == [0, 1, 2]
