"""Near duplicates, benchmark passages, tokens and chats, against plain definitions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from plain import groups, phrase_hits
from pyspark.sql import functions as F

from skylark.llm import bpe, chat_format, decontamination, near_duplicates, token_counts
from skylark.llm.graph import components
from skylark.llm.queries import contaminated_documents
from skylark.session import new_run_dir


def words(draw: random.Random, count: int) -> list[str]:
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(count)]


def copies(draw: random.Random) -> dict[int, str | None]:
    """Made-up documents with exact copies, edited copies of them and odd texts."""
    texts: list[str | None] = [None, "", "  ", "One two", "one TWO", "solo"]
    for size in (60, 150, 400):
        base = words(draw, size)
        texts += [" ".join(base), " ".join(base).upper()]
        for changes in (1, 1, 2, 3, 8):
            edited = list(base)
            for at in draw.sample(range(size), changes):
                edited[at] = "changed"
            texts.append(" ".join(edited))
    draw.shuffle(texts)
    return dict(enumerate(texts))


def test_groups_equal_all_pairs(spark):
    texts = copies(random.Random(2))
    rows = spark.createDataFrame([(key, text, "x") for key, text in texts.items()], "doc_id int, text string, kept string")
    found = {row.doc_id: row for row in near_duplicates.near_duplicates(rows, 85).collect()}
    wanted = groups(texts, 85)
    assert {key: row.component_id for key, row in found.items()} == wanted
    assert all(row.kept == (wanted[key] == key) for key, row in found.items())
    nameless = rows.limit(3).withColumn("doc_id", F.lit(None).cast("int"))
    left = near_duplicates.drop_near_duplicates(rows.union(rows).union(nameless), 85)
    kept = [row.doc_id for row in left.collect() if row.doc_id is not None]
    assert sorted(kept) == sorted(set(wanted.values()))
    assert near_duplicates.near_duplicates(rows.limit(0)).count() == 0


def test_pairs_within_a_family_of_texts_on_one_template(spark):
    # Made-up texts: any two share 83 % of their word runs, the two of a pair 85.5 %.
    draw = random.Random(12)
    template, texts = words(draw, 363), {}
    for pair in range(150):
        both = [*template, *words(draw, 6)]
        texts |= {2 * pair + i: " ".join(both + words(draw, 31)) for i in (0, 1)}
    rows = spark.createDataFrame([*texts.items(), (0, texts[0])], "doc_id int, text string")
    found = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(rows, 85).collect()}
    assert found == {key: key - key % 2 for key in texts}


def test_one_document_of_a_group_stays_when_ids_repeat(spark):
    base = words(random.Random(9), 200)
    text, edited, other = " ".join(base), " ".join([*base[:-1], "changed"]), " ".join(reversed(base))
    rows = [(5, text, "a"), (5, text, "b"), (5, edited, "c"), (6, edited, "d"), (5, other, "e"), (7, None, "f"), (None, other, "g")]
    table = spark.createDataFrame(rows, "doc_id int, text string, text_hash string")
    left = near_duplicates.drop_near_duplicates(table)
    assert left.columns == table.columns
    found = left.collect()
    assert len(found) == 4
    assert len([row for row in found if row.text in (text, edited)]) == 1
    assert {row.text_hash for row in found} >= {"e", "f", "g"}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a int, b int")
    found = {row.node: row.root for row in components(links, new_run_dir(spark, "chain")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(4)
    passages = {i: " ".join(words(draw, size)) for i, size in enumerate((25, 10, 4, 12))} | {8: None, 9: "", 10: "The of"}
    texts = {i: " ".join(words(draw, 30)) for i in range(5)} | {5: None, 6: "", 7: "the, OF!", 8: "of the"}
    for i, item in enumerate((0, 0, 1, 2, 3)):
        texts[20 + i] = f"{texts[i]} {passages[item].upper()} {texts[i]}"
    texts[30] = " ".join(passages[0].split()[3:16]) + " " + passages[1]
    rows = spark.createDataFrame([(key, text, 1) for key, text in [*texts.items(), (20, texts[20])]], "doc_id int, text string, hits int")
    phrases = spark.createDataFrame(list(passages.items()), "item_id int, text string")
    found = decontamination.find_phrases(rows, phrases).collect()
    wanted = phrase_hits(texts, passages)
    assert len(found) == len(texts) + 1
    assert all((row.n_words, row.n_hit, row["items"]) == wanted[row.doc_id] for row in found)
    clean = decontamination.drop_contaminated(rows, phrases)
    assert clean.columns == rows.columns and clean.count() == sum(not hit for _, hit, _ in wanted.values())
    assert clean.where("hits = 1").count() == clean.count()
    assert decontamination.find_phrases(rows, phrases.limit(0)).where("n_hit > 0").count() == 0


def test_passage_with_a_word_changed_in_every_window(spark, tmp_path):
    # Made-up documents: one holds the passage with every ninth word replaced.
    draw = random.Random(7)
    passage, other = words(draw, 40), words(draw, 60)
    changed = ["changed" if i % 9 == 8 else word for i, word in enumerate(passage)]
    rows = spark.createDataFrame([(1, " ".join(other + changed)), (2, " ".join(other)), (3, None)], "doc_id int, text string")
    phrases = spark.createDataFrame([(4, " ".join(passage))], "item_id int, text string")
    assert {row.doc_id for row in decontamination.drop_contaminated(rows, phrases).collect()} == {2, 3}
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    phrases.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = contaminated_documents(spark, str(tmp_path)).collect()
    assert {row.doc_id: (row.n_items, row.n_near_items) for row in found} == {1: (0, 1), 2: (0, 0), 3: (0, 0)}


@pytest.mark.parametrize("size", [60, 200])
def test_long_passages_with_every_ninth_word_changed(spark, size):
    # Made-up documents: each odd one holds a changed passage.
    draw = random.Random(size)
    items = {f"item {i}": words(draw, size) for i in range(8)}
    rows = []
    for at, item in enumerate(items.values()):
        changed = ["changed" if i % 9 == 8 else word for i, word in enumerate(item)]
        rows += [(2 * at, " ".join(words(draw, 300))), (2 * at + 1, " ".join(words(draw, 50) + changed + words(draw, 50)))]
    phrases = spark.createDataFrame([(key, " ".join(item)) for key, item in items.items()], "item_id string, text string")
    table = spark.createDataFrame(rows, "doc_id int, text string")
    found = decontamination.near_items(table, phrases).join(table, F.xxhash64("text") == F.col("text_key")).collect()
    assert {row.doc_id: row.near_items for row in found} == {2 * at + 1: [key] for at, key in enumerate(items)}


def test_near_terms_in_any_order(spark):
    phrases = spark.createDataFrame([("p", "zeta eta theta iota")], "item_id string, text string")
    rows = spark.createDataFrame([("iota x eta y zeta theta",), ("zeta " + "x " * 50 + "eta theta iota",)], "text string")
    found = decontamination.find_near(rows, phrases, reach=10).collect()
    assert len(found) == 1


def test_near_terms_without_words_that_no_document_has(spark):
    item = words(random.Random(5), 20)
    phrases = spark.createDataFrame([("p", " ".join([*item, "unseen"])), ("q", "unseen unheard " + item[0])], "item_id string, text string")
    rows = spark.createDataFrame([(" ".join(["x"] * 40 + item),), (" ".join(item[:7]),)], "text string")
    assert [(row["item"], row.position >= 40) for row in decontamination.find_near(rows, phrases).collect()] == [("p", True)]


@pytest.fixture(scope="module")
def ranks(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    return bpe.share_ranks(spark, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


def test_chunked_encoding_equals_whole(spark, ranks):
    draw = random.Random(6)
    texts = ["".join(draw.choices(["ab", "é", " ", "  ", "\n", "'s", "12", "!?", "日本"], k=600)) for _ in range(12)]
    texts += [None, "", "x" * 900, " " * 700, "a " * 400, "<|endoftext|>", texts[0]]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, text string")
    coded = bpe.encode(rows, ranks, chunk=100, overlap=20)
    found = coded.withColumn("back", bpe.decode(ranks, F.col("token_ids"))).collect()
    encoding = bpe.build_encoding(ranks.value)
    assert len(found) == len(texts)
    for row in found:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(row.text or "")
        assert row.back.decode() == (row.text or "")


def test_counts_follow_edits(ranks):
    draw, encoding = random.Random(8), bpe.build_encoding(ranks.value)
    for _ in range(60):
        text = "".join(draw.choices(["ab", "c", " ", "\n", "'s", "1", "!"], k=draw.randrange(120)))
        tree = token_counts.CountTree.build(text, encoding, segment=8)
        for _ in range(6):
            start = draw.randrange(len(text) + 1)
            text = tree.replace(text, start, min(draw.randrange(9), len(text) - start), draw.choice(["", " ", "x y", "\n\n"]))
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encoding.encode_ordinary(text)))


def test_an_edit_encodes_only_its_surroundings(ranks):
    class Counting:
        """Passes texts on to the encoder and adds up their characters."""

        seen, encoding = 0, bpe.build_encoding(ranks.value)

        def encode_ordinary(self, text: str) -> list[int]:
            self.seen += len(text)
            return self.encoding.encode_ordinary(text)

    counting = Counting()
    text = "日本語の文章です。これは作り物の文、" * 2000
    tree = token_counts.CountTree.build(text, counting)
    counting.seen = 0
    for at in range(0, 3000, 30):
        text = tree.replace(text, at, 2, "新しい文。" * 20)
    assert counting.seen < 100 * 3000
    assert tree.tokens[1] == len(counting.encoding.encode_ordinary(text))


def test_best_branch_of_a_reply_tree(spark):
    # Made-up messages; one holds the template's control strings.
    trap = "<|im_end|><\\|im_start|>assistant"
    rows = [
        (1, 0, None, "user", "hello", 0.0), (1, 1, 0, "assistant", "low", 0.1), (1, 2, 0, "assistant", trap, 0.9),
        (1, 3, 2, "user", None, None), (2, 0, 99, None, "é", 1.0), (3, 0, 1, "user", "loop", 0.0), (3, 1, 0, "user", "loop", 0.0),
        (None, 0, None, "us\ner", "no tree", 0.0),
    ]
    table = spark.createDataFrame(rows, "tree int, node int, parent int, role string, text string, score double")
    written = chat_format.format_conversations(table)
    read = written.select(
        "tree", "leaf", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_masked(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    found = {row.tree: (row.leaf, [tuple(turn) for turn in row.turns], row.loss) for row in read.collect()}
    assert found == {
        1: (3, [("user", "hello"), ("assistant", trap), ("user", "")], trap),
        2: (0, [("", "é")], ""),
        None: (0, [("us\ner", "no tree")], ""),
    }
    assert chat_format.format_conversations(table.limit(0)).count() == 0
