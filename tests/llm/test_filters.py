"""Languages, URLs, quality and licences, on small made-up rows."""

from __future__ import annotations

import random
import re

import pytest
from plain import form
from pyspark.sql import functions as F

from skylark.llm import language, licences, quality_model, quality_rules, url_rules
from skylark.llm.statistics import describe
from skylark.llm.words import word_hashes

ODD = [None, "", " \n\t", "one", "a b c a b c", "# * x | y\n\nx\nx \nx", "é è ü", "word " * 30_000]


def test_statistics_match_their_definition():
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choice("ab #\n\t|é") for _ in range(draw.randrange(80))) for _ in range(200)]
    for text in texts:
        assert describe(text)[:5] == form(text)


def test_hashes_do_not_depend_on_blocks(monkeypatch):
    text = "Some words, SOME words and a verylongword " * 40
    whole = word_hashes(text, fold_case=True).tolist()
    monkeypatch.setattr("skylark.llm.words._BLOCK", 7)
    assert word_hashes(text, fold_case=True).tolist() == whole
    assert whole[0] == whole[2]


def test_languages_of_held_out_texts(spark):
    draw = random.Random(5)
    parts = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"]}
    make = lambda lang: " ".join("".join(draw.choices(parts[lang], k=draw.randrange(1, 5))) for _ in range(30))
    rows = [(i, make(lang), lang) for i in range(30) for lang in parts]
    model = language.fit_languages(spark.createDataFrame(rows, "id int, text string, lang string"), min_count=3)
    asked = [(lang, make(lang).upper()) for lang in parts for _ in range(10)] + [("und", None), ("und", ""), ("und", "12 !")]
    found = spark.createDataFrame(asked, "want string, text string").select("want", language.predict_language(F.col("text"), model).alias("p"))
    for row in found.collect():
        assert row.want == row.p.lang and 0 <= row.p.score <= 1
    untaught = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert untaught.predict("any text") == ("und", 0.0)


def test_url_rules_match_every_rule_tried_in_turn(spark):
    rules = [url_rules.parse_rule(*x) for x in [("net/", "block"), ("example.net/en/", "allow"), ("a.example.net/en/x", "block"), ("org/fr/", "allow")]]
    hosts = ["net", "example.net", "a.example.net", "b.a.example.net", "notexample.net", "netx", "x.org", "EXAMPLE.Net", "example.net:80"]
    urls = [f"http://{host}{path}" for host in hosts for path in ("", "/", "/en/x?y", "/fr/#z", "?q=/en/")]
    rows = [(url, "kept") for url in [*urls, *urls, None, "", "no scheme/en/"]]
    got = url_rules.judge_urls(spark.createDataFrame(rows, "url string, other string"), rules).collect()
    assert len(got) == len(rows)
    for row in got:
        fits = [r for r in rules if (row.host == r.host or row.host.endswith("." + r.host)) and row.path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.text), default=None)
        assert (row.rule, row.verdict) == ((best.text, best.verdict) if best else (None, "allow"))
        if row.url is None or "://" not in row.url:
            assert (row.host, row.path) == ("", "")


def test_many_paths_of_one_host():
    draw = random.Random(2)
    path = lambda: "/" + "".join(draw.choices("ab/", k=draw.randrange(6)))
    rules = [url_rules.UrlRule(draw.choice(["x.org", "org"]), path(), draw.choice(["allow", "block"])) for _ in range(300)]
    sweep = url_rules.Sweep(rules)
    for asked in (path() + path() for _ in range(500)):
        best = max((r for r in rules if asked.startswith(r.path)), key=lambda r: (len(r.text), len(r.host), r.verdict), default=None)
        assert sweep.find("org.x.", asked) == best


def good_text(draw: random.Random) -> str:
    words = ["the", "of", "and", *("".join(draw.choices("abcdefg", k=6)) for _ in range(60))]
    return " ".join(draw.sample(words, len(words))) + "."


def labelled_texts(spark):
    """Made-up documents: plain text, and text with symbols at every word."""
    draw = random.Random(1)
    rows = []
    for i in range(60):
        text = good_text(draw)
        rows.append((i, text if i % 3 else text.replace(" ", "%%% "), int(i % 3 > 0)))
    return spark.createDataFrame(rows, "doc_id int, text string, quality int")


def test_quality_rules_keep_plain_text(spark):
    rows = labelled_texts(spark).withColumn("kept", F.lit("clash"))
    odd = spark.createDataFrame([(100 + i, text) for i, text in enumerate(ODD)], "doc_id int, text string")
    found = quality_rules.judge_quality(rows).collect() + quality_rules.judge_quality(odd).collect()
    assert len(found) == 60 + len(ODD)
    assert {row.kept for row in found if row.doc_id < 100 and row.doc_id % 3} == {True}
    assert {row.kept for row in found if row.doc_id >= 100 or row.doc_id % 3 == 0} == {False}
    assert quality_rules.judge_quality(rows.limit(0)).count() == 0


def test_quality_model_separates_labels_and_scores_anything(spark):
    rows = labelled_texts(spark)
    model = quality_model.fit_quality(rows.drop("quality"), rows.select("doc_id", "quality"))
    assert model.weights
    scored = quality_model.score_quality(rows, model).collect()
    assert all((row.score >= 0.5) == (row.quality == 1) for row in scored)
    odd = spark.createDataFrame([(text,) for text in ODD], "text string")
    assert all(0 <= row.score <= 1 for row in quality_model.score_quality(odd, model).collect())
    one_label = quality_model.fit_quality(rows, rows.where("quality = 1").select("doc_id", "quality"))
    assert not one_label.weights


def test_licence_notices(spark):
    texts = [
        (1, "Some text.\nReleased under the MIT License.\nMore"),
        (2, "this work is LICENSED under the GNU General Public License, Version 2"),
        (3, "The work of the others is under the old tree."),
        (4, None), (5, ""), (1, "Some text.\nReleased under the MIT License.\nMore"),
    ]
    found = licences.scan_licences(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    assert sorted((row.doc_id, row.line_no, row.licence, row.similarity) for row in found) == [(1, 1, "MIT", 1.0), (2, 0, "GPL-2.0", 1.0)]
    with pytest.raises(ValueError):
        licences.scan_licences(spark.createDataFrame(texts, "doc_id int, text string"), least=0)


def pair_set(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def most_similar(text: str, notice: str) -> float:
    """The greatest Dice similarity of the notice with any stretch of its length."""
    said, wanted = pair_set(text), pair_set(notice)
    parts = [set(said[at : at + len(wanted)]) for at in range(len(said))]
    return max((2 * len(part & set(wanted)) / (len(part) + len(set(wanted))) for part in parts), default=0)


def test_notices_wrapped_embedded_and_in_full(spark):
    draw = random.Random(14)
    filler = lambda: " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(40))
    texts, wanted = {}, {}
    for licence, notices in licences.NOTICES.items():
        for notice in notices:
            words = notice.split()
            for changed in (0, len(words) // 30, len(words) // 4):
                edited = list(words)
                for at in draw.sample(range(len(words)), changed):
                    edited[at] = "changed"
                body = "".join(word + draw.choice("    \n") for word in edited)
                texts[len(texts)] = f"{filler()} {body} {filler()}"
                wanted[len(wanted)] = licence
    rows = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found: dict[int, set] = {}
    for row in licences.scan_licences(rows).collect():
        found.setdefault(row.doc_id, set()).add(row.licence)
        assert row.notice == "\n".join(texts[row.doc_id].split("\n")[row.line_no : row.last_line_no + 1])
    for key, text in texts.items():
        best = {licence: max(most_similar(text, notice) for notice in notices) for licence, notices in licences.NOTICES.items()}
        top = max(best.values())
        assert (key in found) == (top >= 0.8), (key, wanted[key], top)
        assert all(best[licence] >= 0.8 for licence in found.get(key, ()))
        assert top < 1 or wanted[key] in found[key]
