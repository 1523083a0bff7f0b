"""Training samples have their size whatever the size of the table, and do not depend on ids."""

from fundloom.llm import language, weak_quality
from fundloom.llm.tables import fixed_sample
from pyspark.sql import functions as F


def test_samples_have_their_size(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"), (F.col("id") % 3 == 0).alias("third"))
    assert fixed_sample(rows, ["doc_id", "text"], 3000).count() == 3000
    assert fixed_sample(rows.limit(100), ["doc_id", "text"], 3000).count() == 100
    assert fixed_sample(rows.limit(0), ["doc_id", "text"], 3000).count() == 0
    counts = {r.third: r["count"] for r in fixed_sample(rows, ["text"], 500, by="third").groupBy("third").count().collect()}
    assert counts == {True: 500, False: 500}


def test_bad_texts_are_rejected_without_labels(spark):
    # Made-up prose, and lines of symbols as broken pages have them.
    good = [(i, " ".join(f"wor{(i * j) % 97}d" for j in range(1, 60)) + ".") for i in range(300) if i % 97]
    bad = [(1000 + i, "## $$ %% || " * 40 + str(i)) for i in range(60)]
    kept = {r.doc_id: r.kept for r in weak_quality.classify_quality(spark.createDataFrame(good + bad, "doc_id long, text string")).collect()}
    assert all(kept[i] for i, _ in good) and sum(kept[i] for i, _ in bad) <= 3


def test_toxic_texts_are_rejected_though_well_formed(spark):
    # Made-up prose; every tenth text insults the reader.
    words = [f"{a}{b}or" for a in "bdfgklmn" for b in "aeiou"]
    text = lambda i: " ".join(words[(i * j + j * j // 7) % len(words)] for j in range(1, 50)) + "."
    rows = [(i, text(i) + (" You pathetic moron!" if i % 10 == 0 else "")) for i in range(1, 400)]
    table = spark.createDataFrame([*rows, *rows[:50], (None, None), (1000, "")], "doc_id long, text string")
    found = weak_quality.classify_quality(table).collect()
    assert len(found) == len(rows) + 52
    assert {r.doc_id for r in found if not r.kept and r.doc_id is not None} == set(range(10, 400, 10))


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ka", "to", "mi", "su"], "bb": ["schr", "ung", "eit", "pf"]}
    text = lambda lang, i: " ".join(syllables[lang][(i * j + j // 3) % 4] + syllables[lang][(i + j * j) % 4] for j in range(80))
    rows = [(lang, text(lang, i)) for lang in syllables for i in range(60)]
    table = spark.createDataFrame(rows, "lang string, text string")
    samples = language.language_samples(table.where(F.xxhash64("text") % 2 == 0))
    found = table.where(F.xxhash64("text") % 2 != 0).select("lang", language.identify_language(F.col("text"), samples).alias("x")).collect()
    assert len(found) > 20 and all(r.lang == r.x.lang_pred for r in found)
    none = table.limit(0)
    assert language.language_samples(none) == {}
    assert none.select(language.identify_language(F.col("text"), {}).alias("x")).count() == 0
