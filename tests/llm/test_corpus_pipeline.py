"""The corpus pipeline on a small folder of tables. All texts are made up for the tests."""

import random

import corpus_pipeline
from termvault.llm.near_duplicates import group_near_duplicates

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int) -> list[str]:
    made = random.Random(seed)
    return ["".join(made.choices("abcdefghijklm", k=made.randint(2, 9))) for _ in range(words)]


def write_tables(spark, folder, rows):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(1, 1, 0), (None, None, None)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")


def test_each_stage_decides_what_the_next_one_sees(spark, workdir):
    clean = [" ".join(prose(i, 120)) for i in range(8)]
    passage = " ".join(prose(50, 80))
    texts = {
        **dict(enumerate(clean)),
        10: None,  # no language
        11: "12 34 56",
        12: "too short",  # fails the quality rules
        13: f"{clean[0]} end",  # a near copy
        14: f"{' '.join(prose(60, 150))} {passage}",
        15: f"{' '.join(prose(61, 150))} {passage}",
    }
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    write_tables(spark, workdir, [*rows, rows[3], (None, " ".join(prose(70, 100)), None, None, None)])
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, workdir))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    language, quality, near, passages = seen
    assert set(language) == {*texts, None} - {10, 11}
    assert set(quality) == set(language) - {12}
    assert set(near) == set(quality) - {13} and docs.count() == len(near)
    assert passages[14] == texts[14] and len(passages[15]) < len(texts[15]) - 300
    assert all(passages[i] == clean[i] for i in range(8))
    packed = corpus_pipeline.run(spark, workdir)
    assert {r["doc_id"] for r in packed.collect()} == set(passages)


def test_copies_four_fifths_alike_are_near_duplicates(spark):
    words = prose(80, 204)  # 200 shingles, of which the second text lacks 20 and has 20 others
    changed = [f"new{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]
    rows = [(i, " ".join(t), "en", "made up", None) for i, t in enumerate([words, changed])]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    assert group_near_duplicates(docs).where("kept").count() == 2
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert [r["doc_id"] for r in kept.collect()] == [0]


def test_an_empty_table_gives_no_sequences(spark, workdir):
    write_tables(spark, workdir, [])
    assert corpus_pipeline.run(spark, workdir).count() == 0
