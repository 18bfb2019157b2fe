"""Mixing of sources by their words; all rows are made up."""

from ohlcflow.llm.curriculum import plan_mix


def test_a_source_without_words_is_returned_and_never_taken(spark):
    rows = [(1, 10, "a"), (2, 30, "a"), (3, 0, "empty"), (4, None, "empty"), (5, 20, None)]
    found = {r["doc_id"]: r for r in plan_mix(spark.createDataFrame(rows, "doc_id long, size long, source string")).collect()}
    assert set(found) == {1, 2, 3, 4, 5}
    assert [(found[k]["size"], found[k]["taken"], found[k]["positions"]) for k in (3, 4)] == [(0, 0, []), (0, 0, [])]
    assert found[3]["source_size"] == 0 and found[3]["target"] == 0
    assert sum(r["taken"] for r in found.values()) == 60


def test_only_sources_without_words(spark):
    found = plan_mix(spark.createDataFrame([(1, 0, "a"), (2, None, None)], "doc_id long, size long, source string")).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in found) == [(1, 0), (2, 0)]
