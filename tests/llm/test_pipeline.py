"""The stages of the corpus pipeline on made-up documents, each with something to remove."""

import random

import corpus_pipeline
from leadflow.session import stored

WORDS = "amber boat cedar dune ember frost grove harbour island jade kettle lantern meadow north orchard pier quarry river".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
BANNER = "this banner line stands over every single page of the old site"


def _text(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n)) + "."


def test_each_stage_removes_its_share_and_keeps_clean_documents(spark, tmp_path):
    clean = {i: _text(i) for i in range(20)}
    item = _text("item", 30)
    texts = clean | {i: f"{BANNER}\n{clean[i]}" for i in range(6)} | {
        50: "too short", 51: None, 52: "", 60: clean[10], 61: clean[11] + " again", 70: _text(70) + " " + item}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], COLUMNS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("b1", item), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left, ids = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, left, str(tmp_path)))
        assert left.columns == docs.columns
        ids.append({r.doc_id for r in left.collect()})
    quality, lines, near, benchmark = ids
    assert quality == set(texts) - {50, 51, 52} == lines
    assert len(near & {10, 60}) == 1 and set(range(20)) - {10, 11} <= near
    assert benchmark == near - {70}
    with_banner = {r.doc_id for r in left.collect() if BANNER in r.text}
    assert with_banner == {5}  # the last document that has a shared line keeps it
    packed = corpus_pipeline.packing_stage(spark, left, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == benchmark
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == benchmark


def test_stages_take_empty_tables(spark, tmp_path):
    for name, columns in (("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id string, text string")):
        spark.createDataFrame([], columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), str(tmp_path)).count() == 0
