"""Retrieval against a brute-force numpy search over the same index."""

import re

import numpy as np
from pyspark.sql import functions as F

from leadflow.operators import retrieval as RT
from leadflow.plans import jobs
from leadflow.sources.tables import Tables


def test_semantic_search_matches_brute_force(spark, data_dir):
    t = Tables(spark, data_dir)
    index = jobs.stored_index(t)
    queries = t.signal_queries
    got = RT.semantic_search(index, queries, k=5).collect()

    chunks = index.select("id", "embedding").collect()
    ids = [r.id for r in chunks]
    mat = np.array([r.embedding for r in chunks], dtype=np.float64)
    qv = {r.query_id: np.array(r.v, dtype=np.float64) for r in queries.select(
        "query_id", RT.embed_column(F.col("query_text")).alias("v")).collect()}
    cn = np.linalg.norm(mat, axis=1)
    for qid, q in qv.items():
        qn = np.linalg.norm(q)
        dots = mat @ q
        with np.errstate(divide="ignore", invalid="ignore"):
            cos = np.where((cn > 0) & (qn > 0), dots / (cn * qn), 0.0)
        scores = np.round(cos, 9)
        order = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[:5]
        want = [(ids[i], float(scores[i])) for i in order]
        mine = sorted((r.rank, r.chunk_id, r.score) for r in got if r.query_id == qid)
        assert [(c, round(s, 9)) for _, c, s in mine] == [(c, round(s, 9)) for c, s in want]


def test_search_by_lead_matches_brute_force(spark, data_dir):
    t = Tables(spark, data_dir)
    index = jobs.stored_index(t)
    leads = jobs.build_scoring_input(spark, data_dir)
    queries = RT.scoring_queries(leads)
    got = RT.search_by_lead(index, queries, k=5).collect()

    by_lead = {}
    for r in index.select("id", "lead_id", "embedding").collect():
        by_lead.setdefault(r.lead_id, []).append((r.id, np.array(r.embedding, dtype=np.float64)))
    qv = {r.lead_id: np.array(r.v, dtype=np.float64) for r in queries.select(
        "lead_id", RT.embed_column(F.col("query_text")).alias("v")).collect()}
    want = []
    for lead, q in qv.items():
        qn = np.linalg.norm(q)
        scored = []
        for cid, e in by_lead.get(lead, []):
            en = np.linalg.norm(e)
            s = float(np.round(e @ q / (en * qn), 9)) if en > 0 and qn > 0 else 0.0
            scored.append((-s, cid))
        for rank, (neg, cid) in enumerate(sorted(scored)[:5], start=1):
            want.append((lead, rank, cid, round(-neg, 9)))
    mine = sorted((r.lead_id, r.rank, r.chunk_id, round(r.score, 9)) for r in got)
    assert mine == sorted(want)


def test_approximate_search_finds_nine_in_ten_and_reads_few_cells(spark, data_dir, tmp_path):
    t = Tables(spark, data_dir)
    index, queries = jobs.stored_index(t), t.signal_queries
    exact = RT.semantic_search(index, queries, k=5).collect()
    RT.write_cells(index, str(tmp_path / "cells"))
    got = RT.approx_search(index, str(tmp_path / "cells"), queries, k=5).collect()
    scores = {}
    for r in exact:
        scores.setdefault(r.query_id, []).append(r.score)
    true = {(r.query_id, r.chunk_id): r.score for r in RT.semantic_search(index, queries, k=200).collect()}
    assert len(got) == len(exact) and all(true.get((r.query_id, r.chunk_id), r.score) == r.score for r in got)
    found = sum(r.score >= min(scores[r.query_id]) for r in got)
    assert found >= 0.9 * len(exact)
    near = RT.chosen_cells(str(tmp_path / "cells"), queries)
    cells = {int(d.name[5:]) for d in (tmp_path / "cells").iterdir() if d.name.startswith("cell=")}
    read = {r.cell for r in near.select("cell").distinct().collect()}
    assert 0 < len(read) < len(cells) / 4
    assert re.search(r"PartitionFilters: \[[^]]*cell#\d+ (IN|INSET)", near._jdf.queryExecution().toString())


def test_approximate_search_of_queries_without_near_chunks(spark, tmp_path):
    chunks = [(f"c{i}", "1", "note", "budget plan") for i in range(3)] + [("d", "2", "note", ""), ("e", "2", "note", "demo")]
    index = RT.embed_chunks(spark.createDataFrame(chunks, "id string, lead_id string, source string, text string"))
    queries = spark.createDataFrame([(1, "budget"), (2, "???"), (3, "zebra")], "query_id int, query_text string")
    RT.write_cells(index, str(tmp_path / "cells"))
    got = RT.approx_search(index, str(tmp_path / "cells"), queries, k=4)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, RT.semantic_search(index, queries, k=4).collect()))


def test_chunks_of_one_lead_are_spread_over_tasks(spark):
    """A lead with nearly all chunks: its chunks meet its query in many groups, and the best are still found."""
    chunks = [(f"c{i:04}", "hot" if i % 50 else "cold", "note", "budget " * (i % 7) + "x" + str(i)) for i in range(2000)]
    index = RT.embed_chunks(spark.createDataFrame(chunks, "id string, lead_id string, source string, text string"))
    queries = spark.createDataFrame([("hot", "budget"), ("cold", "budget"), ("none", "budget")], "lead_id string, query_text string")
    got = sorted(map(tuple, RT.search_by_lead(index, queries, k=5).collect()))
    assert got == sorted(map(tuple, RT.search_by_lead(index, queries, k=5, spread=1).collect())) and len(got) == 10
    plan = RT.search_by_lead(index, queries)._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(lead_id#\d+, part#\d+", plan)


def test_cells_hold_the_strongest_components_and_only_what_is_not_zero(spark, tmp_path):
    vectors = [("a", [0.0, 3.0, -3.0, 1.0]), ("b", [0.5, 0.0, 0.0, -2.0]), ("c", [0.0] * 4)]
    index = spark.createDataFrame([(i, "1", "note", v) for i, v in vectors],
                                  "id string, lead_id string, source string, embedding array<float>")
    RT.write_cells(index, str(tmp_path / "cells"), cells_per_chunk=2)
    laid_out = spark.read.parquet(str(tmp_path / "cells"))
    assert sorted((r.id, r.cell) for r in laid_out.collect()) == [("a", -3), ("a", 2), ("b", -4), ("b", 1), ("c", 0)]
    assert {r.id: len(r.embedding["values"]) // 4 for r in laid_out.collect()} == {"a": 3, "b": 2, "c": 0}
    wanted = index.select("id", F.explode(RT.strongest(F.col("embedding"), 2)).alias("cell")).collect()
    assert sorted(map(tuple, wanted)) == [("a", -3), ("a", 2), ("b", -4), ("b", 1)]


def test_queries_of_leads_are_not_gathered_in_one_place(spark, tmp_path):
    """However small the file of the queries, their token lists may be large."""
    chunks = [(f"c{i}", str(i), "note", "budget") for i in range(20)]
    index = RT.embed_chunks(spark.createDataFrame(chunks, "id string, lead_id string, source string, text string"))
    spark.createDataFrame([(str(i), "budget") for i in range(20)], "lead_id string, query_text string").write.parquet(str(tmp_path / "q"))
    plan = RT.search_by_lead(index, spark.read.parquet(str(tmp_path / "q")))._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"ShuffledHashJoin \[lead_id#\d+, part#\d+", plan)
    assert not re.search(r"BroadcastHashJoin \[lead_id#\d+, part#\d+", plan)


def test_only_busy_leads_have_copies_of_their_query(spark):
    queries = spark.createDataFrame([("busy", "budget"), ("quiet", "demo")], "lead_id string, query_text string")
    busy = spark.createDataFrame([("busy", 3)], "lead_id string, groups int")
    got = sorted((r.lead_id, r.part) for r in RT.for_each_group(queries, busy).collect())
    assert got == [("busy", 0), ("busy", 1), ("busy", 2), ("quiet", 0)]
