"""Encoding, token files and packing against the tokenizers library itself."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import byte_pairs, packing, range_coding, token_files
from cohortlens.llm.word_tokens import WordTokenizer, read_tokenizer

BYTE, WORD = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
ODD_TEXTS = ["", " ", "  a  b \n c", "\x1ca\x85b\xa0 c", "a<|endoftext|> b", "İstanbul ΣΑΣ ß ª ² Ⅷ", "é é 漢字 🙂‍", "'s 'll I'd", "...*** %%$"]


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def numbers(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("path", [BYTE, WORD])
def test_word_tokenizer_equals_the_library(path, corpus_rows):
    tokenizer = WordTokenizer(read_tokenizer(path), max_pieces=50)
    for text in [*ODD_TEXTS, *(r[1] for r in corpus_rows)]:
        assert np.frombuffer(tokenizer.encode(text), tokenizer.dtype).tolist() == library_ids(path, text)


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark, corpus, corpus_rows, no_documents):
    codec = byte_pairs.BytePairCodec(read_tokenizer(BYTE))
    assert [ids.tolist() for ids in codec.encode(ODD_TEXTS)] == [library_ids(BYTE, t) for t in ODD_TEXTS]
    found = byte_pairs.encode_and_decode(corpus, read_tokenizer(BYTE)).collect()
    want = [(r[0], library_ids(BYTE, r[1]), r[1] or "") for r in corpus_rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert byte_pairs.encode_and_decode(no_documents, read_tokenizer(BYTE)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000, 300_000])
def test_range_coding_round_trip_from_every_checkpoint(n):
    symbols = np.random.default_rng(n).geometric(0.01, n) % 5000
    table = range_coding.FrequencyTable.from_counts(np.bincount(symbols, minlength=5001) + (np.arange(5001) == 5000))
    block = range_coding.encode(symbols, table, steps_between=16)
    assert range_coding.decode(block, table).tolist() == symbols.tolist()
    for checkpoint in range(len(block.positions)):
        part = range_coding.decode(block, table, checkpoint, 1)
        at = checkpoint * 16 * block.states.shape[1]
        assert part.tolist() == symbols[at : at + len(part)].tolist()


def test_token_file_round_trip(spark, corpus, corpus_rows, no_documents, tmp_path):
    token_files.write_token_file(corpus, str(tmp_path / "file"), read_tokenizer(BYTE), end_id=0)
    rows = token_files.read_token_file(spark, str(tmp_path / "file")).collect()
    want = sorted([(r[0] is not None, r[0] or 0, [*library_ids(BYTE, r[1]), 0]) for r in corpus_rows])
    start = 0
    for row, (has_id, doc_id, ids) in zip(sorted(rows, key=lambda r: r.start), want, strict=True):
        assert (row.doc_id, row.start, row.n_tokens, numbers(row.ids)) == (doc_id if has_id else None, start, len(ids), ids)
        start += len(ids)
    token_files.write_token_file(no_documents, str(tmp_path / "empty"), read_tokenizer(BYTE), end_id=0)
    assert token_files.read_token_file(spark, str(tmp_path / "empty")).count() == 0


def test_packing_places_every_token_once(corpus, corpus_rows, no_documents):
    pieces = packing.pack_documents(corpus.coalesce(1), read_tokenizer(WORD), end_id=1, capacity=256).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        documents[p.doc_id].append(p)
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at and p.length == len(numbers(p.ids)) > 0
            at += p.length
        assert at <= 256
    total = sum(p.length for p in pieces)
    assert len(sequences) == -(-total // 256)
    for doc_id, text in {r[0]: r[1] for r in corpus_rows if r[0] not in (None, 3)}.items():
        joined = [i for p in sorted(documents[doc_id], key=lambda p: p.start) for i in numbers(p.ids)]
        assert joined == [*library_ids(WORD, text), 1]
    assert packing.pack_documents(no_documents, read_tokenizer(WORD), end_id=1).count() == 0
