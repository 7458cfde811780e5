"""Phrases against plain counting, and languages on texts that were held out. All short texts are made up."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from leadflow.llm.language import fit_languages, predict_languages
from leadflow.llm.phrases import find_collocations


def _plain(rows, max_words=3, min_count=10, percent=50, top=2000):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        phrases, ranked = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}, []
        for p, a in phrases.items():
            around = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not around or 100 * max(around) < percent * a:
                score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, p.decode(), -a, l, r, n[lang], -score


def test_phrases_equal_plain_counts(spark):
    rows = [("en", "New York is big. I love new\tyork, New York City!")] * 12 + [
        ("en", "a a a a a a a a a a a a"), ("fr", None), ("fr", ""), (None, "ça va bien\rça va  mal " * 11), ("en", " .. \n"),
        ("en", "NEW é É york city is a big city " * 15)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("word", F.lit(1)).repartition(3)
    assert sorted(map(tuple, find_collocations(docs).collect())) == sorted(_plain(rows))
    assert sorted(map(tuple, find_collocations(docs, top=2, min_count=5).collect())) == sorted(_plain(rows, top=2, min_count=5))
    # Little text at once: stripes of many tasks are added up.
    assert sorted(map(tuple, find_collocations(docs, bytes_at_once=50, max_words=4).collect())) == sorted(_plain(rows, 4))
    assert find_collocations(docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    held_out = F.col("doc_id") % 3 == 1
    model = fit_languages(docs.where(~held_out), max_docs=100)
    assert set(model.languages) == {"de", "en", "es", "fr"}
    found = predict_languages(docs.where(held_out).withColumn("Score", F.lit("x")), model)
    right, total, low, high = found.agg(
        F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*"), F.min("score"), F.max("score")).first()
    assert total > 300 and right / total > 0.97 and 0 <= low <= high <= 1


def test_languages_of_odd_texts(spark):
    taught = [(i, lang, text) for i in range(9) for lang, text in (("en", "the cat and the dog"), ("de", "der Hund und die Katze"))]
    model = fit_languages(spark.createDataFrame([*taught, (None, "xx", "?"), (1, None, "y")], "doc_id long, lang string, text string"))
    long_text = "12 " * 400_000 + "und die Katze " * 100_000  # longer than what is hashed at once
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "THE DOG"), (4, "THE DOG"), (5, long_text), (6, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.lang_pred, r.score) for r in predict_languages(docs, model).collect())
    assert [(i, lang) for i, lang, _ in got if i != 6] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de")]
    assert {score for i, _, score in got if i < 4} == {0.0}
    nothing = fit_languages(docs.withColumn("lang", F.lit(None)))
    assert {r.lang_pred for r in predict_languages(docs, nothing).collect()} == {"und"}
    assert predict_languages(docs.limit(0), model).count() == 0
