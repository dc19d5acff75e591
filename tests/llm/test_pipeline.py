"""The corpus pipeline over small tables that the test writes."""

import numpy as np

import corpus_pipeline

WORDS = [f"w{i}ord" for i in range(900)]


def prose(seed, n=80):
    return "\n".join(" ".join(np.random.default_rng([seed, i]).choice(WORDS, 20)) for i in range(n // 20))


def test_pipeline_rejects_what_it_should_and_keeps_the_rest(spark, tmp_path):
    question = "Now Tom has 12 apples and gives 3 kg of them to Anna, so how many apples does Tom have left today?"
    # Made-up texts; the insults stand for toxic ones.
    texts = [prose(0), prose(1), prose(0), f"{prose(2)}\n{question}", "you idiot, you stupid moron, you are scum", None, "", prose(3), f"{prose(1)}\n{prose(4)}"]
    rows = [(i, text, "s", "en", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows + rows[7:8], "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {0, 1, 7, 8} <= set(got) <= {0, 1, 5, 6, 7, 8}
    assert got[8].text == prose(4) and got[8].n_chars == len(prose(4)) and got[7].text == prose(3)

    docs = spark.createDataFrame(rows[7:8] * 2 + rows[:3], "doc_id long, text string, source string, lang string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 1, 7]
