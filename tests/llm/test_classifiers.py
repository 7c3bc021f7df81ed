"""Toxicity, quality, language and URL models on held-out rows and odd inputs."""

from __future__ import annotations

import random
from zlib import crc32

from pyspark.sql import functions as F

from orderlake.llm import jobs, language, quality_classifier, toxicity, url_filter

from .conftest import ODD_TEXTS


def accuracy(scored, labels, label: str) -> tuple[float, float]:
    """Share of held-out rows of label 1, and of label 0, that are predicted right."""
    rows = scored.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    right = {r[label]: r["right"] for r in rows.groupBy(label).agg(
        F.avg((F.col("predicted") == F.col(label)).cast("double")).alias("right")).collect()}
    return right[1], right[0]


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = jobs.document_toxicity(spark, folder)
    toxic, clean = accuracy(scored, jobs.table(spark, folder, "labels"), "toxic")
    assert toxic > 0.8 and clean > 0.98


def test_quality_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scored = jobs.document_quality(spark, folder)
    good, poor = accuracy(scored, jobs.table(spark, folder, "labels"), "quality")
    assert good > 0.95 and poor > 0.8


def test_language_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = jobs.document_languages(spark, folder).where("held_out")
    docs = jobs.table(spark, folder, "documents").where("lang IS NOT NULL")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
    assert right.first()[0] > 0.97


def test_offending_sentences_are_located(spark, make_docs):
    texts = [f"A calm line {i}. Another one, number {i}." for i in range(80)]
    bad = [f"A calm line {i}. You utter nitwit {i}! Good day." for i in range(40)]
    model = toxicity.ToxicityModel.fit(texts + bad, [0] * 80 + [1] * 40)
    docs = make_docs(["A calm line. What a nitwit! Good day.", "Another calm line.", *ODD_TEXTS])
    rows = toxicity.score_toxicity(docs.withColumnRenamed("lang", "toxicity"), model)
    first, *others = rows.orderBy("doc_id").collect()
    assert first["toxicity"] >= toxicity.THRESHOLD and first["toxic_sentences"] == ["What a nitwit"]
    assert all(0 <= r["toxicity"] < toxicity.THRESHOLD and not r["toxic_sentences"] for r in others)
    assert toxicity.drop_toxic(docs, model).count() == docs.count() - 1
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_models_without_labels(spark, make_docs):
    docs = make_docs(ODD_TEXTS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    calm = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    assert calm.where("toxicity < 0.01").count() == len(ODD_TEXTS)
    unsure = quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, labels))
    assert unsure.where("quality BETWEEN 0 AND 1").count() == len(ODD_TEXTS)
    unknown = language.detect_languages(docs, language.fit_languages(docs.where("lang = 'xx'")))
    assert unknown.where("lang_pred = 'und'").count() == len(ODD_TEXTS)


def test_a_text_of_two_languages(spark, make_docs):
    english = "the quick brown fox jumps over the lazy dog while they were watching this with"
    german = "der schnelle braune fuchs springt über den faulen hund während sie nicht zuschauen"
    model = language.LanguageModel.fit([("en", english * 5), ("de", german * 5)])
    docs = make_docs([english, f"{german} {german} {english}", None, "12 !?"])
    rows = language.detect_languages(docs, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["en", "de", "und", "und"]
    assert [r["lang_set"] for r in rows] == [["en"], ["de", "en"], [], []]
    assert 0.5 < rows[1]["lang_score"] < 0.8
    assert language.drop_undetermined(docs, model).count() == 2


def test_no_text_with_letters_is_lost_without_labels(make_docs):
    docs = make_docs(ODD_TEXTS).withColumn("lang", F.lit(None).cast("string"))
    kept = language.drop_undetermined(docs, language.fit_languages(docs))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 4, 5, 6, 8, 9, 10}


def test_languages_are_learned_from_long_texts(make_docs):
    docs = make_docs([f"these are the words of text {i} " * 2_000 for i in range(4)])
    assert language.fit_languages(docs).languages == ["en"]


def test_url_rules_and_models(spark):
    urls = {
        "http://A.example.com/fr/1?x": ("a.example.com", "/fr/1", "com/", "allow"),
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1#t": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://shop1.com": ("shop1.com", "", None, "allow"),  # no path, so no rule: the models decide
        None: ("", "", None, "allow"),
    }
    known = [f"http://shop{i}.com/fr/{i}" for i in range(60)]
    known += [f"http://pills{i}.net/es/{i}" for i in range(60)]
    new = {"http://shop7.org/fr/9": "allow", "http://pills7.org/es/9": "block"}
    pages = spark.createDataFrame([(u, "x") for u in [*urls, "mailto:someone", *known, *new]], "url string, rule string")
    rows = {r["url"]: r for r in url_filter.filter_urls(pages, jobs.URL_RULES).collect()}
    for url, wanted in urls.items():
        assert tuple(rows[url][c] for c in ("host", "path", "rule", "verdict")) == wanted
    assert {u: rows[u]["verdict"] for u in new} == new
    # Without a host no rule fits; the models read it like any other.
    assert [rows["mailto:someone"][c] for c in ("host", "path", "rule")] == ["", "", None]
    assert rows["mailto:someone"]["difference"] != 0
    assert url_filter.filter_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_rare_strings_of_urls_count(spark):
    """More distinct strings than any list of frequent ones would hold."""
    draw = random.Random(1)
    # Every eleventh has characters of its own, the last in order.
    first = [0xA000 if i % 11 == 0 else 0x4E00 for i in range(1500)]
    tails = ["".join(chr(draw.randrange(f, f + 0x400)) for _ in range(60)) for f in first]
    known = [f"shop.com/{t}" if i % 2 else f"shop.net/es/{t}" for i, t in enumerate(tails)]
    learned = [i for i, k in enumerate(known) if crc32(f"http://{k}".encode()) % url_filter.CALIBRATION_PART]
    new = {f"http://a.org/{tails[i]}": i % 2 for i in learned}
    pages = spark.createDataFrame([(u,) for u in [*new, *(f"http://{k}" for k in known)]], "url string")
    rows = url_filter.filter_urls(pages, jobs.URL_RULES).where("rule IS NULL").collect()
    assert len(rows) == len(new)
    assert all((r["difference"] > 0.5) == new[r["url"]] for r in rows)
    assert all((r["difference"] < -0.5) != new[r["url"]] for r in rows)


def test_models_read_what_follows_the_path_as_a_plain_loop_does(spark):
    """Made-up URLs: those that rules reject carry a session in the query, accepted ones a page."""
    known = [f"http://{'a.com' if i % 2 else 'b.net/es'}/{i}?{'page' if i % 2 else 'session'}={i}" for i in range(200)]
    new = ["http://c.org/x?page=7", "http://c.org/x?session=7", "http://c.org/x#page", ""]
    pages = spark.createDataFrame([(u,) for u in [*known, *new, None]], "url string")
    rows = {r["url"]: r for r in url_filter.filter_urls(pages, jobs.URL_RULES).collect()}
    assert rows[new[0]]["difference"] > rows[new[1]]["difference"]
    assert rows[""]["verdict"] == rows[None]["verdict"] == "allow"

    counts: dict[str, list[int]] = {}
    for u in known:
        if crc32(u.encode()) % url_filter.CALIBRATION_PART:
            text, side = f"\x02{u}\x03", "b.net" in u
            counts.setdefault("", [0, 0])[side] += len(text) - 1
            for i in range(len(text)):
                for end in range(i + 1, min(i + url_filter.ORDER + 1, len(text)) + 1):
                    counts.setdefault(text[i:end], [0, 0])[side] += 1
    for u in new[:3]:
        text = f"\x02{u}\x03"
        values = [url_filter.log_ratio(text[max(0, i - url_filter.ORDER) : i + 1], counts) for i in range(1, len(text))]
        assert abs(rows[u]["difference"] - sum(values) / len(values)) < 1e-6
