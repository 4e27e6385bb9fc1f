"""The queries over stored tables and the corpus pipeline, on small tables with odd rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from plain import form, groups, phrase_hits, sha

import corpus_pipeline
from skylark.llm import bpe, queries


def sentence(draw: random.Random, lang: str, count: int) -> str:
    """Made-up words of one of two invented languages."""
    parts = {"aa": ["ka", "to", "mi", "lu"], "bb": ["sch", "ung", "er", "ost"]}[lang]
    return " ".join("".join(draw.choices(parts, k=draw.randrange(2, 6))) for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents in two languages, good ones and junk, with copies, a benchmark passage and odd texts."""
    draw, rows, folder = random.Random(21), [], str(tmp_path_factory.mktemp("tables"))
    for at in range(240):
        lang = draw.choice(["aa", "bb"])
        good = at % 4 > 0
        text = sentence(draw, lang, draw.randrange(60, 200)) if good else "# | * " * 40 + sentence(draw, lang, 20)
        rows.append((at, text, lang, int(good)))
    passage = sentence(draw, "aa", 40)
    rows += [(300, rows[1][1], "aa", 1), (301, rows[2][1] + " more", None, 1), (302, f"{rows[3][1]} {passage}", "aa", 1)]
    rows += [(310, None, None, 0), (311, "", "aa", 0), (312, " \n ", None, 0), (313, sentence(draw, "bb", 30_000), "bb", 1), (314, "12 !", None, 0)]
    documents = [(key, text, lang, "s", len(text or "")) for key, text, lang, _ in rows]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(key, good, 0) for key, _, _, good in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    benchmark = [("q1", passage), ("q2", sentence(draw, "bb", 20)), ("q3", None)]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {key: (text, lang, good) for key, text, lang, good in rows}, dict(benchmark)


def in_fold(key: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(key).encode()) % folds == fold


def test_languages(spark, tables):
    folder, rows, _ = tables
    found = {row.doc_id: row for row in queries.document_languages(spark, folder).collect()}
    assert found.keys() == rows.keys()
    for key, (text, lang, _) in rows.items():
        assert found[key].held_out == in_fold(key, 4, 2) and 0 <= found[key].score <= 1
        if not any(char.isalpha() for char in text or ""):
            assert found[key].lang_pred == "und"
        elif lang and key < 300:
            assert found[key].lang_pred == lang


def test_form_and_quality(spark, tables):
    folder, rows, _ = tables
    for row in queries.document_quality_rules(spark, folder).collect():
        counts = form(rows[row.doc_id][0])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.base_failed and row.kept)
    scored = queries.document_quality_scores(spark, folder).collect()
    assert len(scored) == len(rows)
    held_out = [row for row in scored if row.held_out and row.doc_id < 240]
    assert all(row.held_out == in_fold(row.doc_id, 5, 0) and row.predicted == (row.score >= 0.3) for row in scored)
    assert np.mean([row.predicted == rows[row.doc_id][2] for row in held_out]) > 0.95


def test_copies_and_passages(spark, tables):
    folder, rows, benchmark = tables
    texts = {key: row[0] for key, row in rows.items()}
    assert {row.doc_id: row.component_id for row in queries.document_groups(spark, folder).collect()} == groups(texts, 85)
    wanted = phrase_hits(texts, benchmark)
    for row in queries.contaminated_documents(spark, folder).collect():
        n_words, n_hit, items = wanted[row.doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (n_words, n_hit, len(items), sha(",".join(items)), n_hit > 0)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="names no vocabulary")
def test_tokens_and_packs(spark, tables):
    folder, rows, _ = tables
    with open(queries.rank_file(), "rb") as file:
        encoding = bpe.build_encoding(file.read())
    for row in queries.document_tokens(spark, folder).collect():
        text = rows[row.doc_id][0] or ""
        ids = encoding.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text))

    import tokenizers

    whole = tokenizers.Tokenizer.from_file(queries.rank_file("byte_bpe_50k.json"))
    tokens = {key: np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for key, (text, _, _) in rows.items()}
    pieces = queries.packed_documents(spark, folder, 256).collect()
    assert all(zlib.crc32(tokens[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces)
    assert sum(p.length for p in pieces) == sum(map(len, tokens.values()))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="names no vocabulary")
def test_pipeline_keeps_clean_documents_once(spark, tables):
    folder, rows, _ = tables
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids", "n_tokens"]
    kept = {row.doc_id for row in found.select("doc_id").collect()}
    good = {key for key, (_, _, quality) in rows.items() if quality and key < 240}
    assert len(kept & good) >= 0.9 * len(good)
    assert not kept & {300, 301, 302, 310, 311, 312, 314} and not any(key % 4 == 0 for key in kept if key < 240)
