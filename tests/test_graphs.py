"""Linked groups on made-up links."""

from __future__ import annotations

from clickweave.operators.graphs import _to_smallest_lower, connected_components


def test_a_vertex_with_very_many_neighbours_is_split(spark):
    names = ["autoBroadcastJoinThreshold", "adaptive.autoBroadcastJoinThreshold", "adaptive.skewJoin.skewedPartitionThresholdInBytes", "adaptive.advisoryPartitionSizeInBytes"]
    settings = dict(zip([f"spark.sql.{name}" for name in names], ["-1", "-1", "16k", "16k"]))
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        links = spark.range(1, 200_000).selectExpr("id AS vertex", "0L AS lower").union(spark.range(1, 200_000).selectExpr("300000L AS vertex", "id AS lower"))
        joined = _to_smallest_lower(links)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        groups = connected_components(links.selectExpr("vertex AS a", "lower AS b"))
        assert groups.where("component = 0").select("vertex").distinct().count() == 200_001
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
