"""Each operator on small made-up documents, odd rows and an empty table included."""

from __future__ import annotations

import os
import random
import tracemalloc
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_copies
from wavekit.llm import line_duplicates, near_duplicates, secrets
from wavekit.llm import repeated_passages as passages_module
from wavekit.llm.bpe_transducer import Transducer
from wavekit.llm.contamination import contained_items
from wavekit.llm.fingerprints import digests_with_row_below, edit_likeness
from wavekit.llm.graph import components
from wavekit.llm.line_duplicates import drop_repeated_lines, within_edits
from wavekit.llm.near_duplicates import near_duplicate_groups
from wavekit.llm.packing import pack
from wavekit.llm.quality_votes import N_TERMS, fit, vote
from wavekit.llm.repeated_passages import SHINGLE, repeated_passages
from wavekit.llm.sharding import assign_shards, ring_points
from wavekit.llm.spans import BASE, mix, words
from wavekit.llm.token_counts import count_tokens, tokenizer_file

COLUMNS = "doc_id long, text string, node string, id int, n int, line string, count int, hash int"


def prose(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(2, 9))) for _ in range(n)]


def table(spark, texts: dict[int | None, str | None]):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, 2, None, 3, 4) for i, t in texts.items()], COLUMNS)


ODD = {900: None, 901: "", 902: " \n\t ", 903: "one", 904: "é 漢字 😀 ''s  \n\n don't <|endoftext|>x", 905: "word " * 30_000, None: "no key"}


@pytest.fixture(scope="module")
def documents(spark):
    base = prose(1, 200)
    near = base[:100] + ["changed"] + base[101:]
    texts = {i: " ".join(prose(i, 120)) for i in range(10, 30)}
    return table(spark, ODD | texts | {1: " ".join(base), 2: " ".join(base).upper(), 3: " ".join(near), 4: " ".join(base[:60] + prose(9, 140))})


def test_token_counts_equal_the_library(spark, documents):
    library = Tokenizer.from_file(tokenizer_file())
    rows = documents.select("text", count_tokens(F.col("text"), tokenizer_file()).alias("found")).collect()
    assert [r.found for r in rows] == [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in rows]


def test_few_texts_use_a_small_part_of_the_transition_table():
    machine = Transducer(tokenizer_file())
    machine.encode([b"A few words, zebras and xylophones."])
    assert np.flatnonzero(machine.goto).max() < 100 * 256


def test_near_duplicates_share_the_lowest_key(spark, documents):
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in near_duplicate_groups(documents, "doc_id", "text").collect()}
    assert [found[i][0] for i in (1, 2, 3, 4)] == [1, 1, 1, 4]
    assert all(found[i] == (i, n) for i, n in {900: 0, 901: 0, 902: 0, 903: 1, 905: 1}.items())
    assert None not in found and len(found) == documents.count() - 1


def test_more_near_copies_than_a_node_holds_are_one_group(spark):
    base = prose(3, 120)
    copies = {i: " ".join(base[:5] + [f"edit{i}"] + base[6:]) for i in range(700)}
    found = near_duplicate_groups(table(spark, copies), "doc_id", "text").select("component_id").distinct().collect()
    assert [r[0] for r in found] == [0]


def test_links_between_blocks_of_a_large_group_count(spark):
    # Each text differs from the one before in one word, so only near neighbours are linked, in one long chain.
    text, chain = prose(5, 120), {}
    for i, new in enumerate(prose(6, 700)):
        text[i % 120] = new
        chain[i] = " ".join(text)
    found = near_duplicate_groups(table(spark, chain), "doc_id", "text").select("component_id").distinct().collect()
    assert [r[0] for r in found] == [0]


def pairs_in_one_family(count: int) -> dict[int, str]:
    """Made-up texts of which all share most words, but only 2 i and 2 i + 1 are near duplicates."""
    common, texts = prose(7, 75), {}
    for i in range(count):
        own = prose(8000 + i, 25)
        texts[2 * i] = " ".join(common + own)
        texts[2 * i + 1] = " ".join(common[:30] + [f"edit{i}"] + common[31:] + own[:-1] + ["end"])
    return texts


def test_components_of_few_links_take_few_parts(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = components(spark.range(200).where("id % 50 > 0").select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")))
        assert found.rdd.getNumPartitions() == 2
        assert {tuple(r) for r in found.collect()} == {(i, i // 50 * 50) for i in range(200)}
    finally:
        spark.conf.unset(setting)


def test_pairs_among_many_texts_of_one_template_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 32)
    found = near_duplicate_groups(table(spark, pairs_in_one_family(600)), "doc_id", "text").collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(1200)}


def test_the_pipeline_keeps_one_text_of_each_pair_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 32)
    kept = drop_near_copies(spark, table(spark, pairs_in_one_family(600)), "").select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 1200, 2))


def passages_of_one_key(count: int) -> list[list[str]]:
    """Unlike passages of 60 words that hold the two phrases with the lowest hashes of many, so that all share their minima."""
    phrases = prose(2, 100_000)
    data = " ".join(phrases).encode()
    hashes = words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[2]
    shingle = np.zeros(len(hashes) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        shingle = shingle * np.uint64(BASE) + hashes[k : k + len(shingle)]
    low, next_low = (phrases[at : at + SHINGLE] for at in (int(mix(shingle + np.uint64(k)).argmin()) for k in (0, 1)))
    return [prose(50 + i, 20) + low + prose(60 + i, 10) + next_low + prose(70 + i, 20) for i in range(count)]


def test_repeats_around_common_phrases_are_all_found(spark):
    passages = passages_of_one_key(6)
    texts = {i: " ".join(prose(100 + i, 30) + passages[i % 6] + prose(200 + i, 30)) for i in range(12)}
    found = {(r.doc_id, r.first_doc_id, r.start_word, r.end_word) for r in repeated_passages(table(spark, texts), "doc_id", "text").collect()}
    assert found == {(i + 6, i, 30, 90) for i in range(6)}


def test_repeats_of_any_passage_of_a_long_document_are_found(spark):
    passages = passages_of_one_key(4)
    long = [word for i, passage in enumerate(passages) for word in prose(300 + i, 90) + passage]
    texts = {0: " ".join(long)} | {i: " ".join(prose(400 + i, 30) + passages[i] + prose(500 + i, 30)) for i in (1, 2, 3)}
    found = {(r.doc_id, r.first_doc_id, r.start_word, r.end_word, r.first_start_word) for r in repeated_passages(table(spark, texts), "doc_id", "text").collect()}
    assert found == {(i, 0, 30, 90, 150 * i + 90) for i in (1, 2, 3)}


@pytest.mark.parametrize("node_windows", [8192, 4])
def test_near_equal_passages_around_common_phrases_are_all_found(spark, monkeypatch, node_windows):
    monkeypatch.setattr(passages_module, "NODE_WINDOWS", node_windows)
    passages = passages_of_one_key(6)
    changed = [[f"changed{at}" if at in (12, 32, 49) else word for at, word in enumerate(passage)] for passage in passages]
    texts = {i: " ".join(prose(100 + i, 30) + (passages + changed)[i] + prose(200 + i, 30)) for i in range(12)}
    found = {(r.doc_id, r.first_doc_id, r.start_word, r.end_word) for r in repeated_passages(table(spark, texts), "doc_id", "text").collect()}
    assert found == {(i + 6, i, 30, 90) for i in range(6)}


def test_all_of_a_long_run_of_one_word_is_found(spark):
    runs = {1: "again " * 70, 2: "again " * 700, 3: "other " * 700}
    texts = {i: " ".join(prose(600 + i, 30) + run.split() + prose(700 + i, 30)) for i, run in runs.items()}
    rows = repeated_passages(table(spark, texts), "doc_id", "text").collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(2, 1)} and len(rows) < 100
    assert {at for r in rows for at in range(r.start_word, r.end_word)} == set(range(30, 730))


def stretch_of(a: list[str], b: list[str]) -> int:
    """Words of the best stretch of two equally long passages, a mismatch cancelling four matches."""
    best = score = begin = 0
    for i, (x, y) in enumerate(zip(a, b), 1):
        score += 1 if x == y else -4
        if score <= 0:
            score, begin = 0, i
        elif score > best:
            best, length = score, i - begin
    return length


@pytest.mark.parametrize("changed", [3, 6])
def test_nine_in_ten_near_equal_passages_are_found(spark, changed):
    rnd, texts, accepted = random.Random(changed), {}, set()
    for i in range(300):
        passage = prose(20_000 + i, 60)
        other = list(passage)
        for at in rnd.sample(range(60), changed):
            other[at] = f"changed{at}"
        texts[i] = " ".join(prose(30_000 + i, 40) + passage + prose(40_000 + i, 40))
        texts[1000 + i] = " ".join(prose(50_000 + i, 25) + other + prose(60_000 + i, 70))
        if stretch_of(passage, other) >= 50:
            accepted.add((1000 + i, i))
    found = {(r.doc_id, r.first_doc_id) for r in repeated_passages(table(spark, texts), "doc_id", "text").collect()}
    assert found <= {(1000 + i, i) for i in range(300)}
    assert len(accepted) > 150 and len(found & accepted) >= 0.9 * len(accepted)


def test_passages_of_fifty_words_are_found(spark, documents):
    found = {(r.doc_id, r.first_doc_id): (r.start_word, r.end_word) for r in repeated_passages(documents, "doc_id", "text").collect()}
    assert found[4, 1] == (0, 60)
    assert found[2, 1] == (0, 200)
    assert {i for pair in found for i in pair} == {1, 2, 3, 4}


def test_fitting_holds_little_more_than_the_terms_of_the_labelled_texts(spark):
    labelled = spark.range(4000).select("id", F.concat_ws(" ", F.lit("Some words of text"), "id").alias("text"), (F.col("id") % 2).alias("label"))
    tracemalloc.start()
    fit(labelled, "text", "label", "id")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3.2 * 4000 * N_TERMS * 4


def test_repeated_lines_go_and_whole_copies_stay(spark):
    line = "This made-up notice stands in very many of the pages here."
    own = {i: "\n".join(" ".join(prose(100 * i + k, 12)) for k in range(4)) for i in range(6)}
    texts = {i: f"{t}\n{line if i else line.replace('many', 'mamy')}\nshort" for i, t in own.items()} | {7: f"{own[0]}\n{line}", 900: None, 901: "", None: line}
    rows = {r.doc_id: (r.text, r.lines_dropped) for r in drop_repeated_lines(table(spark, texts), "doc_id", "text").collect()}
    assert rows[0] == (texts[0], 0)
    assert all(rows[i] == (f"{own[i]}\nshort", 1) for i in range(1, 6))
    assert rows[7] == (texts[7], 0) and rows[900] == (None, 0) and rows[901] == ("", 0) and rows[None] == (line, 0)


def test_only_a_copy_of_one_document_keeps_its_lines(spark):
    own = {i: [" ".join(prose(700 + 10 * i + k, 12)) for k in range(4)] for i in range(5)}
    scattered = [own[i][k] for i in range(4) for k in (0, 1)]
    texts = {i: "\n".join(lines) for i, lines in own.items()} | {
        10: "\n".join([*scattered, "its own end"]),
        11: "\n".join([own[4][0]] * 6 + ["another end"]),
        12: "\n".join([" ".join(prose(790, 12))] * 6),
        13: "\n".join([*own[2], own[3][2], own[2][0]]),
    }
    rows = {r.doc_id: (r.text, r.lines_dropped) for r in drop_repeated_lines(table(spark, texts), "doc_id", "text").collect()}
    assert rows[10] == ("its own end", 8) and rows[11] == ("another end", 6)
    assert rows[12] == (" ".join(prose(790, 12)), 5)
    assert rows[13] == (texts[2], 2)


def test_short_notices_go_and_ordinary_short_lines_stay(spark):
    ordinary = ["Yes, he said.", "    return the value", "for i in range(10):", "Introduction"]
    rest = {i: "\n".join([" ".join(prose(800 + i, 12)), *ordinary]) for i in range(6)}
    texts = {i: f"{t}\nAll rights reserved.\n{'Seen in three texts.' if i < 3 else 'end'}" for i, t in rest.items()}
    rows = {r.doc_id: (r.text, r.lines_dropped) for r in drop_repeated_lines(table(spark, texts), "doc_id", "text").collect()}
    assert rows[0] == (texts[0], 0)
    assert all(rows[i] == (texts[i].replace("\nAll rights reserved.", ""), 1) for i in range(1, 6))


def test_banded_edit_distance_equals_the_full_table():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rnd = random.Random(4)
    texts = [bytes(rnd.choices(b"ab", k=rnd.randint(6, 9))) for _ in range(60)]
    a, b = (x.ravel() for x in np.meshgrid(range(60), range(60)))
    for edits in range(4):
        near = np.abs([len(texts[i]) - len(texts[j]) for i, j in zip(a, b)]) <= edits
        found = within_edits(texts, a[near], b[near], edits)
        assert found.tolist() == [distance(texts[i], texts[j]) <= edits for i, j in zip(a[near], b[near])]


def test_benchmark_items_are_found_whole_or_nearly(spark, documents):
    item = prose(1, 200)[20:60]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(prose(77, 40))), (3, None), (4, "two words"), (None, "x")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in contained_items(documents, items, "doc_id", "text", "item_id", "text").collect()}
    assert set(found) == {(i, 1) for i in (1, 2, 3, 4)} and set(found.values()) == {1.0}


def test_packing_places_every_token_once(spark, documents):
    library = Tokenizer.from_file(tokenizer_file())
    pieces = pack(documents, "doc_id", "text", tokenizer_file(), window=64).toPandas()
    ids = {r.doc_id: np.append(library.encode(r.text or "", add_special_tokens=False).ids, 0).astype("<u4") for r in documents.where("doc_id IS NOT NULL").collect()}
    for key, rows in pieces.groupby("doc_id"):
        rows = rows.sort_values("start")
        assert rows.start.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() == len(ids[key])
        assert all(crc32(ids[key][s : s + n].tobytes()) == c for s, n, c in zip(rows.start, rows.length, rows.ids_crc32))
    for _, rows in pieces.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 64


def test_fingerprints_follow_the_edit(spark, documents):
    rows = edit_likeness(documents, "doc_id", "text").toPandas().set_index("doc_id")
    texts = {r.doc_id: r.text or "" for r in documents.where("doc_id IS NOT NULL").collect()}
    assert rows.n_chars.to_dict() == {i: len(t) for i, t in texts.items()}
    assert rows.fingerprint[900] == rows.fingerprint[901]
    assert (rows.near_edited[10:29] > rows.near_next[10:29]).mean() > 0.9
    assert rows.near_next[2] < rows.near_edited[2] and rows.near_next.between(0, 1).all()


def test_fingerprints_of_large_batches_are_made_in_parts():
    texts = [" ".join(prose(i, 50_000)) for i in range(4)]
    parts = list(digests_with_row_below(iter([pa.RecordBatch.from_pydict({"id": [0, 1, 2, 3], "text": texts})])))
    assert max(part.num_rows for part in parts) < 4
    rows = [row for part in parts for row in part.to_pylist()]
    edited = [t[: len(t) - len(t) // 4] + u[: len(t) // 4] for t, u in zip(texts, [*texts[1:], ""])]
    assert [(r["id"], r["after"], r["edited_sha256"]) for r in rows] == [(i, i + 1 if i < 3 else None, sha256(t.encode()).hexdigest()) for i, t in enumerate(edited)]


def test_shards_are_even_and_a_new_shard_moves_no_other_point(spark, documents):
    rows = assign_shards(documents.union(documents.where("doc_id = 1")), "doc_id", 5, 16).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) == documents.count() + 1 and sizes.max() - sizes.min() <= 1
    assert all(sorted(r.slot) == list(range(len(r))) for _, r in rows.groupby("shard"))
    assert set(ring_points(5, 16)) <= set(ring_points(6, 16))


def test_quality_votes_tell_prose_from_junk(spark):
    good = {i: " ".join(prose(i, 60)) + "." for i in range(60)}
    junk = {i: " ".join(w.upper() + "!!" for w in prose(i, 60)) for i in range(60, 120)}
    docs = table(spark, good | junk)
    model = fit(docs.where("doc_id % 5 <> 0").withColumn("label", F.col("doc_id") < 60), "text", "label", "doc_id")
    scores = {r.doc_id: r.score for r in docs.where("doc_id % 5 = 0").union(table(spark, ODD)).select("doc_id", vote(F.col("text"), model, spark).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i < 60) for i in range(0, 120, 5))
    assert all(0 <= s <= 1 for s in scores.values())


def test_the_forest_keeps_keys_and_drops_paths(spark):
    # Made-up credentials and harmless strings.
    rnd = random.Random(8)
    texts = {i: f'the token = "{rnd.getrandbits(160):040x}" here' if i % 2 else f"see /home/{prose(i, 1)[0]}/documents/readme.txt there" for i in range(80)}
    found = secrets.candidates(table(spark, texts | ODD), "doc_id", "text").withColumn("label", F.col("doc_id") % 2 == 1)
    model = secrets.fit(found.where("doc_id < 60"), "label")
    rows = secrets.scan(table(spark, texts | ODD), "doc_id", "text", model).where("doc_id BETWEEN 60 AND 80").collect()
    assert len(rows) == 20 and all(r.is_secret == (r.doc_id % 2 == 1) for r in rows)


def test_empty_tables_give_empty_results(spark):
    none = table(spark, {})
    items = spark.createDataFrame([], "item_id long, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for found in (
        near_duplicate_groups(none, "doc_id", "text"),
        repeated_passages(none, "doc_id", "text"),
        drop_repeated_lines(none, "doc_id", "text"),
        contained_items(none, items, "doc_id", "text", "item_id", "text"),
        pack(none, "doc_id", "text", tokenizer),
        edit_likeness(none, "doc_id", "text"),
        assign_shards(none, "doc_id", 3),
        secrets.scan(none, "doc_id", "text", None),
        none.select(vote(F.col("text"), fit(none, "text", "n", "doc_id"), spark)),
    ):
        assert found.count() == 0


@pytest.mark.parametrize(("count", "crowded", "closing"), [(4000, 8192, ""), (1000, 64, ""), (1000, 64, " and so it was written down in the made-up log")])
def test_near_equal_lines_with_common_parts_are_all_found(spark, monkeypatch, count, crowded, closing):
    # Made-up log lines: every pair differs in one letter, and all share more than a third of their bytes.
    monkeypatch.setattr(line_duplicates, "CROWDED_LINES", crowded)
    monkeypatch.setattr(line_duplicates, "SAMPLE", 4)
    opening = "The made-up monitor of the northern station reports: "
    own = [" ".join(prose(5000 + i, 5)) for i in range(count)]
    texts = {i: opening + t + closing for i, t in enumerate(own)} | {10_000 + i: f"{opening}{t[:-2]}Q{t[-1]}{closing}" for i, t in enumerate(own)}
    found = {(r.doc_id, r.first_key) for r in line_duplicates.repeated_lines(table(spark, texts), "doc_id", "text").collect()}
    assert found == {(10_000 + i, i) for i in range(count)}


def test_very_long_lines_are_compared_whole():
    long = " ".join(prose(6, 200_000)).encode()
    texts = [long, long[:500_000] + b"#" + long[500_000:-1], long[:-3] + b"###", b"x" + long]
    assert within_edits(texts, np.array([0, 0, 0, 1]), np.array([1, 2, 3, 3]), 2).tolist() == [True, False, True, False]
