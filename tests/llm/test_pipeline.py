"""All stages of the corpus pipeline, one after the other, on irregular documents made up for the test."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, size string, score string, kept string, taken string, class_id string, others int"


def made_up(k):
    return " ".join(f"w{k}x{i}" for i in range(40))


def write_tables(spark, folder, rows):
    spark.createDataFrame([(*r, "size", "score", "kept", None, "class", 7) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 4 == 0)) for k in range(100, 180)]
    spark.createDataFrame(labels if rows else [], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_keeps_clean_documents_and_the_callers_columns(spark, tmp_path):
    near = made_up(1).split()
    rows = [
        (1, made_up(1), "a"), (2, made_up(1), "a"), (3, " ".join([*near[:-1], "edited"]), "a"), (4, made_up(4), "b"), (4, made_up(4), "b"),
        (5, None, "a"), (6, "", None), (7, made_up(7), None), (None, made_up(8), "b"), (9, made_up(9) * 50, "b"),
        *[(k, made_up(k) + (" nasty" if k % 4 == 0 else " nice"), "c") for k in range(100, 180)],
    ]
    write_tables(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        found = docs.collect()
        assert docs.columns == ["doc_id", "text", "source", "size", "score", "kept", "taken", "class_id", "others"]
        assert {tuple(r)[3:] for r in found} == {("size", "score", "kept", None, "class", 7)}
        kept[name] = [r.doc_id for r in found]
    clean = [r[0] for r in rows if " nasty" not in (r[1] or "")]
    assert sorted(kept["toxicity"], key=str) == sorted(clean, key=str)
    assert {1, 5} & set(kept["exact duplicates"]) == set() and {2, 3, 4, 6, 7, None, 9} <= set(kept["exact duplicates"])
    assert {2, 4, 6, 7, None, 9} <= set(kept["near duplicates"]) and 3 not in kept["near duplicates"]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(kept["source mix"])


def test_no_documents_give_no_pieces(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
