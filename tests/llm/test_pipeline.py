"""The corpus pipeline stage by stage, on documents made up for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(12)
    prose = [" ".join(f"w{rng.randrange(4000)}" for _ in range(200)) for _ in range(8)]
    passage = " ".join(f"test{k}" for k in range(40))
    edited = prose[1].split()
    edited[100] = "edited"
    texts = {**{k: prose[k] for k in range(6)}, 10: prose[0], 11: " ".join(edited), 12: "too short", 13: "spam and eggs " * 90, 14: None,
             15: f"{prose[6]} {passage}"}
    rows = [(k, text, "ab"[k % 2], -1.0, "kept") for k, text in texts.items()]
    # columns of the documents' own may be named like those that operators add
    spark.createDataFrame(rows, "doc_id long, text string, source string, position double, size string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = [{0, 1, 2, 3, 4, 5, 10, 11, 15}, {0, 1, 2, 3, 4, 5, 15}, {0, 1, 2, 3, 4, 5}]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(str(tmp_path / f"stage-{number}"))
        docs = spark.read.parquet(str(tmp_path / f"stage-{number}"))
        assert {r["doc_id"] for r in docs.collect()} == left[number]
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in final} <= left[2] and final
    assert all(0 <= r["shard"] < 16 and r["position"] == -1.0 and r["size"] == "kept" for r in final)
