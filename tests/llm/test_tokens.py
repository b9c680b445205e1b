"""Exact round trips of tokens, with random and odd texts."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closingbell.llm import encoding, packing, token_files

ENCODER = encoding.TextEncoder(encoding.definition())
TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
TEXTS = ["two words", "", None, "a  b\n c", "x" * 5000, "It's 12½ км, <|endoftext|>!", "two words", "long text " * 3000]


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aB é\n\t'ls12½д!*_漢  ́\x1c"), max_size=12))
def test_parts_give_the_ids_of_the_whole(text):
    assert ENCODER.ids(text).tolist() == ids_of(text)


def test_added_tokens_in_a_text_keep_their_ids():
    name = "<|endoftext|>"
    for text in (name, f"one {name} two", f"a{name}{name} b", f"{name[:-1]} >"):
        assert ENCODER.ids(text).tolist() == ids_of(text)
    assert ENCODER.ids(name).tolist() == [TOKENIZER.token_to_id(name)]


@given(st.integers(1, 32), st.data())
def test_packed_ids_come_back(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2**bits - 1), min_size=1, max_size=200)), np.uint64)
    start = data.draw(st.integers(0, len(ids) - 1))
    assert token_files.unpack(token_files.pack(ids, bits), bits, start, len(ids)).tolist() == ids[start:].tolist()


def test_token_files_round_trip(documents, scratch):
    blocks = token_files.write_tokens(documents(*reversed(list(enumerate(TEXTS)))), f"{scratch}/tokens")
    every = [x for t in TEXTS for x in [*ids_of(t), 2]]
    assert token_files.read_range(blocks, 0, len(every)).tolist() == every
    assert token_files.read_range(blocks, 5, 4000).tolist() == every[5:4000]
    for row in token_files.read_documents(blocks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == every[row.start : row.start + row.n_tokens] == [*ids_of(TEXTS[row.doc_id]), 2]


def test_sequences_hold_every_token_once(documents):
    pieces, sequences = {}, {}
    for r in packing.pack_documents(documents(*TEXTS), room=64).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: sum((x for _, x in sorted(p)), []) for i, p in pieces.items()} == {i: [*ids_of(t), 0] for i, t in enumerate(TEXTS)}
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 64 and total & (total - 1) == 0
    assert packing.pack_documents(documents()).count() == 0


def test_first_fit_decreasing():
    assert packing.first_fit_decreasing([5, 6, 4, 3, 2], 10) == [[1, 2], [0, 3, 4]]
