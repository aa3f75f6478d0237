import os
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitereg.llm import pieces, token_files
from sitereg.llm.ans import CHECKPOINT_STEPS, LANES, Coder, frequency_table
from sitereg.session import run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")
SHARDS = st.sampled_from(["the", "ing", " ", "  ", "a", "é", "漢", "\n", "▁", "12", "...", "😀", "\x00", "<s>", "aaaa", "\u3000", "'s", "<|endoftext|>"])


@pytest.fixture(scope="module")
def coders():
    model = pieces.default_model()
    tokenizer = Tokenizer.from_file(BYTES)
    with open(BYTES, encoding="utf-8") as file:
        return (pieces.PieceEncoder(pieces.PieceTable(model)), sentencepiece.SentencePieceProcessor(model_file=model),
                token_files.TextEncoder(file.read()), tokenizer)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(SHARDS, max_size=12).map("".join), min_size=1, max_size=5))
def test_ids_equal_those_of_the_libraries(coders, texts):
    ours, theirs, words, tokenizer = coders
    ids, bounds = ours.encode(texts)
    for text, a, b, other in zip(texts, bounds, bounds[1:], words.encode(texts, 2)):
        assert ids[a:b].tolist() == theirs.encode(text) + [2]
        assert ours.decode(ids[a:b]) == theirs.decode(theirs.encode(text))
        assert other.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("n", [0, 1, LANES - 1, LANES + 1, 3 * CHECKPOINT_STEPS * LANES + 5])
def test_coding_round_trip_from_every_checkpoint(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 999).astype(np.uint32)
    coder = Coder(frequency_table(np.bincount(ids, minlength=1000)))
    words, states, offsets = coder.encode(ids)
    assert (coder.decode(words, states, offsets, n) == ids).all()
    for first in range(len(offsets)):
        assert (coder.decode(words, states, offsets, n, first) == ids[first * CHECKPOINT_STEPS * LANES:]).all()


def test_token_files_hold_every_row_in_order(spark, docs, coders):
    path = run_dir(spark, "test-tokens")
    found = token_files.token_file_digests(docs, path, BYTES, 2).orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    start = 0
    for row, text in zip(found, rows):
        ids = np.array(coders[3].encode(text.text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_files.token_file_digests(docs.limit(0), run_dir(spark, "test-tokens"), BYTES, 2).count() == 0


def test_pieces_of_odd_rows(docs, coders):
    for row, text in zip(pieces.with_pieces(docs, pieces.default_model()).collect(), docs.collect()):
        assert row.ids == coders[1].encode(text.text or "") + [2]
        assert row.decoded == (text.text or "").replace("▁", " ")


def test_texts_without_spaces_are_not_all_remembered(coders):
    """Made-up texts, each of which is one word."""
    ours, _, words, _ = coders
    draw = np.random.default_rng(4)
    texts = ["".join(map(chr, row)) for row in draw.integers(0x4E00, 0x9000, (3000, 1000))]
    for i in range(0, len(texts), 100):
        ours.encode(texts[i:i + 100])
        words.encode(texts[i:i + 100], 2)
        assert sum(map(len, ours.known.values())) <= pieces.REMEMBERED_IDS
        assert words.known.nbytes + words.ids.nbytes <= token_files.REMEMBERED + (2 << 20)
