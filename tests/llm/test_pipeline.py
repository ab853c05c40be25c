"""The whole pipeline on invented documents, with cases planted for every stage."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(2000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    docs = {i: text(rng.randint(80, 200)) + "." for i in range(300)}
    labels = [(i, 1) for i in range(150)]
    for i in range(300, 450):  # junk, most of it labelled
        docs[i] = " ".join(rng.choices(["###", "$$$", "|", "BUY", "!!!", "9"], k=60))
        labels += [(i, 0)] if i < 420 else []
    exact = {500 + i: docs[i] for i in range(20)}
    near = {600 + i: docs[i] + " end" for i in range(20)}
    question = text(40)
    leaks = {700 + i: f"{text(60)} {question} {text(60)}" for i in range(10)}
    secret = "AKIA" + "ABCDEFGH01234567"  # made up for the test
    keys = {800 + i: f"{text(60)} {secret} {text(60)}" for i in range(10)}
    clean = {900 + i: f"{text(50)} yes {text(50)}" for i in range(30)}
    every = docs | exact | near | leaks | keys | clean
    rows = [(i, t, "en", "web" if i % 3 else "books", len(t)) for i, t in every.items()]
    rows += [(None, text(100), "en", None, None), (1000, None, None, "web", 0), (1001, "", "en", "web", 0)]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": (labels, "doc_id long, quality int"), "benchmark": ([(1, question), (2, "Yes")], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    kept, source = {}, str(tmp_path)
    current = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / "out" / name.replace(" ", "-"))
        stage(spark, current, source).write.parquet(path)
        current = spark.read.parquet(path)
        assert current.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in current.collect()}
    good = kept["quality classifier"]
    assert not good.keys() & set(range(300, 450)) and len(good.keys() & clean.keys()) >= 28
    single = kept["near duplicates"]
    assert not single.keys() & exact.keys() and len(single.keys() & set(range(20))) >= 18
    assert len(single.keys() & near.keys()) <= 10
    free = kept["benchmark decontamination"]
    assert not free.keys() & leaks.keys() and free.keys() | leaks.keys() >= single.keys()
    masked = kept["secret scan"]
    assert masked.keys() == free.keys() and len(masked.keys() & keys.keys()) >= 9 and not any(secret in (t or "") for t in masked.values())
    assert kept["source mixing"].keys() <= masked.keys() and len(kept["source mixing"]) > 100

    assert {r.doc_id for r in corpus_pipeline.run(spark, source).collect()} == kept["source mixing"].keys()
