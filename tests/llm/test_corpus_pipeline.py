import random

import corpus_pipeline


def text_of(seed, words=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(words))


def test_each_stage_decides_over_what_the_one_before_kept(spark, tmp_path):
    secret = "password=madeUp123"  # Made up for the test.
    rows = [(i, f"{text_of(i)} {secret if i == 3 else ''}", "en", f"s{i % 2}", 9, None) for i in range(40)]
    rows += [(100, rows[5][1] + " more", "en", "s1", 9, None), (101, "too short", "en", "s0", 9, None), (102, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, extra string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        ids = [r.doc_id for r in kept.collect()]
        assert not {101, 102} & set(ids)
        if name != "quality rules":
            assert 100 not in ids and 5 in ids or name == "source mix"
        if name == "secrets":
            assert sorted(ids) == list(range(40)) and not kept.where(f"contains(text, '{secret}')").count()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(ids)


def test_empty_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
