"""Connected components of link tables."""
from marketlens.llm.components import components


def test_links_are_computed_once(spark):
    """Links may depend on the order in which rows arrive, so a second computation could contradict the first."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    chain = spark.range(50).selectExpr("id as a", "id + 1 as b").mapInArrow(count, "a long, b long")
    found = {r["node"]: r["root"] for r in components(chain).collect()}
    assert {node: root for node, root in found.items() if node != root} == {k: 0 for k in range(1, 51)}
    assert computed.value == 50
