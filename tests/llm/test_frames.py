from pyspark.sql import functions as F

from flagfall.llm.frames import broadcast_if_within_limits, staged
from tests.comparing import get_physical_plan


def test_skips_broadcast_above_row_limit_regardless_of_compression(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_join_plan(n_rows):
        zeros_df = staged(spark.range(n_rows).select(F.lit(0).alias("id")), "zeros")
        return get_physical_plan(
            spark.range(5).join(broadcast_if_within_limits(zeros_df), "id")
        )

    assert "Broadcast" in get_join_plan(1000) and "Broadcast" not in get_join_plan(
        1_000_000
    )
