"""Whole documents in few sequences, on made-up texts."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from wavekit.llm.best_fit_packing import best_fit, pack_whole
from wavekit.llm.token_counts import tokenizer_file

COLUMNS = "doc_id long, text string, node long, load int, id int, length string"


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    rnd = random.Random(6)
    odd = {900: None, 901: "", 902: "é 漢字 😀 <|endoftext|>", 903: "word " * 3000, None: "no key"}
    return {i: " ".join("".join(rnd.choices("abcdefgh", k=4)) for _ in range(rnd.randint(1, 60))) for i in range(600)} | odd


@pytest.mark.parametrize("node_pieces", [500_000, 50])
def test_every_token_has_one_place_and_few_sequences_are_used(spark, texts, node_pieces):
    rows = [(i, t, 1, 2, 3, "x") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5]], COLUMNS).repartition(24)
    pieces = pack_whole(docs, "doc_id", "text", tokenizer_file(), window=256, node_pieces=node_pieces, fan_in=4).toPandas()
    library = Tokenizer.from_file(tokenizer_file())
    for key, found in pieces[pieces.doc_id.notna() & (pieces.doc_id != 5)].groupby("doc_id"):
        ids = np.append(library.encode(texts[key] or "", add_special_tokens=False).ids, 0).astype("<u4")
        found = found.sort_values("piece")
        assert found.piece.tolist() == list(range(len(found))) and (found.length[1:] == 256).all()
        assert found.start.tolist() == [0, *found.length.cumsum()[:-1]] and found.length.sum() == len(ids)
        assert all(crc32(ids[s : s + n].tobytes()) == c for s, n, c in zip(found.start, found.length, found.ids_crc32))
    assert (pieces.doc_id == 5).sum() == 2 and pieces.doc_id.isna().sum() == 1
    for _, found in pieces.groupby("sequence_id"):
        found = found.sort_values("offset")
        assert found.offset.tolist() == [0, *found.length.cumsum()[:-1]] and found.length.sum() <= 256
    used = pieces.sequence_id.nunique()
    assert used <= (best_fit(pieces.length.to_numpy(), 256)[0].max() + 1) * (1.01 if node_pieces > 50 else 1.05)


def test_best_fit_takes_the_smallest_room():
    placed, offset = best_fit(np.array([3, 7, 6, 4, 10, 1]), 10)
    assert placed.tolist() == [1, 1, 2, 2, 0, 3] and offset.tolist() == [7, 0, 0, 6, 0, 0]


def test_no_documents_need_no_sequences(spark):
    assert pack_whole(spark.createDataFrame([], COLUMNS), "doc_id", "text", tokenizer_file()).count() == 0
