"""The corpus pipeline on a small corpus with one planted case for every stage; all texts are made up."""

from __future__ import annotations

import corpus_pipeline
from linecraft.sources.workspace import materialize
from tests.llm.corpora import prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, benchmark_text):
    clean = [(i, prose(i, 60)) for i in range(90)]
    rude = [(100 + i, f"{prose(500 + i, 30)} you blithering nincompoop {prose(600 + i, 10)} nincompoop") for i in range(30)]
    copies = [(200, clean[3][1]), (3, clean[3][1]), (201, clean[4][1] + " end")]
    unnamed = [(None, prose(900, 50)), (None, prose(900, 50))]
    leak = [(300, f"{prose(901, 20)} {benchmark_text} {prose(902, 20)}")]
    banner = [(400 + i, f"{prose(950 + i, 50)}\nall rights reserved by this made-up site") for i in range(8)]
    rows = [*clean, *rude, *copies, *unnamed, *leak, *banner, (500, None), (501, "")]
    rows = [(i, text, "en", f"site{at % 20}", len(text or "")) for at, (i, text) in enumerate(rows)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 130)) for i in [*range(90), *range(100, 130)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, benchmark_text)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    _write(spark, str(tmp_path), prose(990, 20))
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), f"{tmp_path}/after {name}")
        assert docs.columns == columns
        kept[name] = docs.collect()
    ids = {name: sorted(r.doc_id or 0 for r in rows) for name, rows in kept.items()}
    assert not set(range(100, 130)) & set(ids["toxicity"]) and {*range(90), 300} <= set(ids["toxicity"])
    assert sum("rights reserved" in (r.text or "") for r in kept["line dedup"]) == 1
    assert ids["near duplicates"].count(3) == 1 and not {200, 201} & set(ids["near duplicates"])
    assert sum(r.doc_id is None for r in kept["near duplicates"]) == 1
    assert set(ids["near duplicates"]) - set(ids["benchmark decontamination"]) == {300}
    assert {*range(90), *range(400, 408), 500, 501} <= set(ids["benchmark decontamination"])


def test_run_on_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
