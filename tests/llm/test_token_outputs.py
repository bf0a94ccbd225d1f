import os
import zlib

import numpy as np
import pytest

from tidemark.llm.encoder import TextEncoder
from tidemark.llm.jobs import tokenizer_rules
from tidemark.llm.packing import assign, pack_documents
from tidemark.llm.token_files import read_token_files, with_checksum, write_token_files

TEXTS = ["", None, " ", "  ", "a  b", "a \n b", "\n\n x", "foo ", " foo  \t bar", "it's  'll ok",
         "x <|endoftext|> y", "e ́x", "ΑΣ ΟΔΟΣ.", "a" * 3000, "日本 語　 テ",
         "a\x1c \x1cb", "\r\n \r\n a", "Éa, Straße\nÀÿ İstanbul ªµº a×b naïve\ufb01 ǅz", "the cat sat on the mat. " * 900, "the cat"]


def tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_rules(name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder = TextEncoder(tokenizer_rules(name), max_pieces=5)
    whole = tokenizer(name)
    for _ in range(2):
        ids, begin = encoder.encode(TEXTS)
        for i, text in enumerate(TEXTS):
            assert ids[begin[i]:begin[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_sequences_are_full_and_balanced():
    lengths = [1, 7, 2048, 5000, 3, 900, 1500, 1500, 700, 0, 4096]
    rows = list(assign(lengths, 2048))
    by_sequence = {}
    for _, _, n, sequence, offset in rows:
        by_sequence.setdefault(sequence, []).append((offset, n))
    assert len(by_sequence) == -(-sum(lengths) // 2048)
    for pieces in by_sequence.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= 2048
    for document, total in enumerate(lengths):
        end = 0
        for start, n in sorted((s, n) for d, s, n, _, _ in rows if d == document):
            assert start == end
            end += n
        assert end == total


def test_packed_ids_make_up_the_documents(spark):
    whole = tokenizer("byte_bpe_50k.json")
    df = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(TEXTS)] + [(None, "x", 1)],
                               "doc_id long, text string, length int").coalesce(1)
    rows = pack_documents(df, tokenizer_rules("byte_bpe_50k.json"), window_tokens=500).collect()
    documents = {}
    for r in rows:
        documents.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.ids))
        assert len(r.ids) == 4 * r.length
    assert sum(r.length for r in rows) == sum(
        len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for t in [*TEXTS, "x"])
    joined = b"".join(x for _, x in sorted(max(documents.values(), key=len)))
    ids = whole.encode(TEXTS[-2], add_special_tokens=False).ids + [1]
    assert joined == np.array(ids, "<u4").tobytes()
    assert pack_documents(df.limit(0), tokenizer_rules("byte_bpe_50k.json")).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    whole = tokenizer("word_bpe_49k.json")
    df = spark.createDataFrame([(100 - i, t, 1) for i, t in enumerate(TEXTS)],
                               "doc_id long, text string, ids int").repartition(3)
    write_token_files(df, str(tmp_path / "ids"), tokenizer_rules("word_bpe_49k.json"))
    assert [f for f in os.listdir(tmp_path / "ids") if f.endswith(".orc")]
    rows = sorted(with_checksum(read_token_files(spark, str(tmp_path / "ids"))).collect())
    start = 0
    for r, (i, text) in zip(rows, sorted((100 - i, t) for i, t in enumerate(TEXTS)), strict=True):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(r) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_of_an_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(df, str(tmp_path / "ids"), tokenizer_rules("word_bpe_49k.json"))
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
