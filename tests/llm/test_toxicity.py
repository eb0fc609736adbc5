"""Held-out accuracy on labelled documents, and scores of odd rows."""

import random

from utxolake.llm import toxicity

MILD, HARSH = ["shoddy", "sloppy"], ["vilest", "filth"]


def made_up(rng, grade):
    words = [rng.choice("alder birch cedar elm fir hazel larch maple oak pine".split()) + rng.choice(["", "s", "y"]) for _ in range(rng.randint(20, 200))]
    for _ in range(3 if grade else 0):
        words.insert(rng.randint(0, len(words)), rng.choice(MILD if grade == 1 else HARSH) + rng.choice(["", "est", ",", "!"]))
    return " ".join(words)


def test_held_out_grades(spark):
    rng = random.Random(1)
    rows = [(k, made_up(rng, k % 3), k % 3) for k in range(900)]
    labelled = spark.createDataFrame([*rows[:600], (-1, None, 1), (-2, "elm", None)], "doc_id long, text string, grade int")
    model = toxicity.fit(labelled, 3)
    assert model.thresholds[0] < model.thresholds[1]
    rest = spark.createDataFrame([(k, t, g, 0.0) for k, t, g in rows[600:]], "doc_id long, text string, grade int, severity double")
    got = toxicity.score(rest, model, reject=2).collect()
    assert sum(abs(r["severity"] - r["grade"]) < 0.5 for r in got) > 0.95 * len(got)
    assert sum(r["toxic"] == (r["grade"] == 2) for r in got) > 0.97 * len(got)


def test_odd_rows(spark, documents):
    model = toxicity.fit(spark.createDataFrame([], "text string, grade int"), 3)
    got = toxicity.score(documents([(1, None), (1, None), (None, ""), (4, "x " * 300_000)]), model).collect()
    assert len(got) == 4 and not any(r["toxic"] for r in got)
    assert toxicity.score(documents([]), model).count() == 0


def test_labels_are_drawn_for_each_grade(spark):
    labels = spark.createDataFrame([(k % 90, k % 90 % 2) for k in range(180)] + [(None, 0), (5, None)], "doc_id long, grade int")
    got = [tuple(r) for r in toxicity.chosen_labels(labels, 3, rows=20).collect()]
    assert len(got) == len(set(got)) == 40 and sum(g for _, g in got) == 20
    assert all(k % 2 == g for k, g in got)
    assert sorted(got) == sorted(tuple(r) for r in toxicity.chosen_labels(labels.repartition(5), 3, rows=20).collect())
