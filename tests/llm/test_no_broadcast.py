"""Tables that grow with the documents stay out of the driver's memory."""

from corpus_pipeline import keep_one_of_near_duplicates
from lendkit.llm.components import _with_least
from lendkit.llm.simhash import group_near_duplicates


def plan_after_running(df):
    """The plan as adaptive execution left it; it turns joins of small tables into broadcasts."""
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    return execution.executedPlan().toString()


def test_groups_of_near_duplicates_are_joined_without_broadcast(spark):
    docs = spark.createDataFrame([(i, f"a few words of text {i // 2}") for i in range(40)], "doc_id long, text string")
    plan = plan_after_running(group_near_duplicates(docs))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_links_are_contracted_without_broadcast(spark):
    links = spark.createDataFrame([(i, i - 1) for i in range(1, 40)], "node long, to long")
    plan = plan_after_running(_with_least(links.repartition(4)))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_are_left_out_without_broadcast(spark):
    rows = [(i % 38, f"a few words of text {i // 2}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    plan = plan_after_running(keep_one_of_near_duplicates(spark, docs, ""))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
