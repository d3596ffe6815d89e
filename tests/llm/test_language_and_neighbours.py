import random

import numpy as np
from pyspark.sql import functions as F

from flatfold.llm import language, neighbours

# Words of three made-up languages that differ in their frequent letters and endings.
ENDINGS = {"aa": ["ona", "ila", "ura"], "bb": ["ung", "eit", "sch"], "cc": ["ție", "ăm", "esc"]}


def sentence(draw, name):
    return " ".join("".join(draw.choices("bdklmnprst", k=draw.randrange(1, 4))) + draw.choice(ENDINGS[name]) for _ in range(draw.randrange(5, 40)))


def test_held_out_documents_get_their_language(spark):
    draw = random.Random(1)
    labelled = [(i, sentence(draw, name), name, "old") for i, name in enumerate(draw.choices(list(ENDINGS), [1, 3, 9], k=600))]
    odd = [(900, None, "aa", ""), (901, "", None, ""), (902, "12 + 3 = 15!", "bb", ""), (903, sentence(draw, "bb") * 300, "bb", "")]
    docs = spark.createDataFrame(labelled + odd, "doc_id long, text string, lang string, score string")
    model = language.fit_from(docs.where(~language.held_out(F.col("doc_id"))))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902)) and found[903].lang_pred == "bb"
    tested = [r.doc_id for r in docs.where(language.held_out(F.col("doc_id")) & (F.col("doc_id") < 900)).collect()]
    assert len(tested) > 50 and np.mean([found[i].lang_pred == found[i].lang for i in tested]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())


def test_without_labels_every_text_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language.identify(docs, language.fit_from(docs)).collect()] == ["und"]
    assert language.identify(docs.limit(0), language.fit_from(docs.limit(0))).count() == 0


def test_every_language_is_learned(spark):
    draw = random.Random(2)
    # Made-up texts, one or two for each of many languages.
    rows = [(i, sentence(draw, "cc") * draw.choice([1, 9]), f"l{i % 130:03}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_from(docs)
    assert model.languages == sorted({name for _, _, name in rows})
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    for i, text, _ in rows:
        data = np.frombuffer(text.encode(), np.uint8)
        cut = language._stretches(data, np.array([0, len(data)]))[0]
        means = model.label(cut.T).transpose(0, 2, 1).reshape(130, -1)[:, : len(data)].mean(axis=1, dtype=np.float64)
        assert abs(found[i].score - means.max()) < 1e-5 and means[model.languages.index(found[i].lang_pred)] > means.max() - 1e-5


def test_gradients_match_finite_differences():
    draw = np.random.default_rng(0)
    model = language.fit(["ab", "cd"], ["x", "y"], steps=0, hidden=3)
    data, labels = draw.integers(97, 101, (7, 5)).astype(np.uint8), np.array([0, 1, 1, 0, 1])
    for weights in (model.ahead, model.behind):
        for name in ("byte_gates", "byte_new", "state_gates", "state_new"):
            setattr(weights, name, getattr(weights, name).astype(np.float64))
    model.out = model.out.astype(np.float64)

    def loss():
        chosen = model.label(data)[labels, :, np.arange(5)]
        return -np.log(chosen).mean()

    for weight, slope in zip(model.weights(), model.gradients(data, labels)):
        at = np.unravel_index(np.abs(slope).argmax(), weight.shape)
        kept, step = weight[at], 1e-2
        weight[at] = kept + step
        above = loss()
        weight[at] = kept - step
        below = loss()
        weight[at] = kept
        assert abs((above - below) / (2 * step) - slope[at]) < 0.02 * abs(slope[at]) + 1e-4


def by_brute_force(rows, queries, k):
    usable = {i: np.array(v, float) for i, v in rows if v and len(v) == 8 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    found = {}
    for query in queries & usable.keys():
        v = usable[query]
        scores = [(-(v @ w) / (np.linalg.norm(v) * np.linalg.norm(w)), i) for i, w in usable.items() if i != query]
        found[query] = sorted((round(s, 12), i) for s, i in scores)[:k]
    return found


def test_nearest_match_brute_force(spark):
    draw = np.random.default_rng(6)
    rows = [(i, v) for i, v in enumerate(draw.normal(size=(1500, 8)).tolist())]
    rows += [(i, rows[100][1]) for i in range(1500, 1900)]  # Very many equal vectors.
    rows += [(2000, None), (2010, [0.0] * 8), (2020, [float("nan")] + [1.0] * 7), (2030, [None] + [1.0] * 7), (2040, [1.0] * 3), (2050, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, leaf int")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0, trees=6, leaf=50).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((round(-r.score, 12), r.vec_id))
    expected = by_brute_force(rows, set(range(0, 2100, 10)), 5)
    assert found.keys() == expected.keys() and all(len(own) == 5 for own in found.values())
    hits = [hit[1] in {i for _, i in expected[query]} for query, own in found.items() for hit in own]
    assert np.mean(hits) >= 0.9
    assert found[1500] == expected[1500]


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(50, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") == 50).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 0.0), (2, 2, 0.0)]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
