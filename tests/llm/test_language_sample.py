"""Languages are learned however rare they are; the sentences are made up for the test."""

from ohlcflow.llm.language_id import fit_languages, identify_languages


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    common = [(k, f"the weather was fine and number {k} of the boats went out", "en") for k in range(600)]
    rare = [(1000 + k, "das Wetter war schlecht und die Boote blieben im Hafen", "de") for k in range(2)]
    docs = spark.createDataFrame(common + rare + [(None, None, None), (2000, "", "en")], "doc_id long, text string, lang string")
    model = fit_languages(docs, most_docs=30)
    asked = spark.createDataFrame([(1, "die Boote und das Wetter"), (2, "the boats and the weather")], "doc_id long, text string")
    assert {row.doc_id: row.lang_pred for row in identify_languages(asked, model).collect()} == {1: "de", 2: "en"}
