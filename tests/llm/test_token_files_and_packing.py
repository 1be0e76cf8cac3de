"""Token ids against the tokenizer itself, packed pieces and token files against a round trip."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import zstandard

from fluxline.llm.binary import SEEKABLE_END, read_token_files, with_starts, write_token_files
from fluxline.llm.packing import binary_lengths, pack_documents, packed_documents
from fluxline.llm.binary import tokenized_documents
from fluxline.llm.tokens import TextEncoder
from fluxline.session import fresh_folder

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def expected_ids(path: str, texts: list[str | None], end_id: int) -> list[bytes]:
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path).encode_batch([x or "" for x in texts], add_special_tokens=False)
    return [np.array([*x.ids, end_id], "<u4").tobytes() for x in found]


@pytest.fixture(params=FILES)
def tokenizer(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_words_are_encoded_as_in_their_text(tokenizer):
    texts = [
        "", "a", "\n", " a\n\n b, c", "it's, we've. ,. .,", "naïve² ªº µ ŉ Ǆ", "Aİ, B. İİ.", "русский, 日本語 テキスト.",
        "e\u0301te\u0301. \u0301a", "soft\u00adhyphen\u00a0space\u2003wide", "a.b,c ,a .b", "x" * 3000 + " yÿ", None,
    ]
    encoder = TextEncoder(tokenizer, keep=5)
    for _ in range(3):
        assert [x + b"\7\0\0\0" for x in encoder.encode(texts)] == expected_ids(tokenizer, texts, 7)
        assert len(encoder.known.earlier) < 60


def test_words_in_use_outlast_those_that_occur_once(tokenizer):
    encoder = TextEncoder(tokenizer, keep=20)
    texts = [f"one\nOne\nÜbung\n one {'x' * i}\ny{'z' * i} one" for i in range(1, 60)]
    assert [encoder.encode([x])[0] + b"\7\0\0\0" for x in texts] == expected_ids(tokenizer, texts, 7)
    assert " one" in encoder.known and " xxx" not in encoder.known


def test_lengths_are_powers_of_two():
    assert binary_lengths(2600, 2048) == [2048, 512, 32, 8]
    for total in range(1, 300):
        lengths = binary_lengths(total, 64)
        assert sum(lengths) == total and all(x & (x - 1) == 0 and x <= 64 for x in lengths)


def test_pieces_hold_every_id_once(odd_documents, tokenizer):
    rows = odd_documents.collect()
    pieces = pack_documents(odd_documents, tokenizer, end_id=1, longest=256).collect()
    wanted = sorted(zip([r.doc_id for r in rows], expected_ids(tokenizer, [r.text for r in rows], 1)))
    found: list[tuple[int, bytes]] = []
    for piece in sorted(pieces, key=lambda p: p.sequence_id):
        if piece.start == 0:
            found.append((piece.doc_id, b""))
        assert piece.length * 4 == len(piece.ids) and piece.start * 4 == len(found[-1][1])
        found[-1] = piece.doc_id, found[-1][1] + bytes(piece.ids)
    assert sorted(found) == wanted
    assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_token_files_round_trip(spark, odd_documents, tokenizer):
    folder = fresh_folder(spark, "round-trip")
    write_token_files(odd_documents, folder, tokenizer, end_id=0, file_bytes=5000)
    rows = sorted(odd_documents.collect(), key=lambda r: r.doc_id)
    wanted = list(zip([r.doc_id for r in rows], expected_ids(tokenizer, [r.text for r in rows], 0)))
    read = read_token_files(spark, folder).selectExpr("*", "octet_length(ids) div 4 as n_tokens")
    found = sorted(with_starts(read).collect(), key=lambda r: r.start)
    assert [(r.doc_id, bytes(r.ids)) for r in found] == wanted
    assert [r.start for r in found] == [0, *np.cumsum([len(x) // 4 for _, x in wanted])[:-1]]
    some = read_token_files(spark, folder, wanted=[3, 15]).collect()
    assert sorted((r.doc_id, bytes(r.ids)) for r in some) == [x for x in wanted if x[0] in (3, 15)]


def test_files_are_plain_zstandard_and_checked(spark, odd_documents, tokenizer):
    folder = fresh_folder(spark, "plain")
    write_token_files(odd_documents.where("doc_id = 9"), folder, tokenizer, end_id=0)
    (content,) = [bytes(r.content) for r in spark.read.format("binaryFile").load(folder).collect() if r.length]
    assert content.endswith(SEEKABLE_END)
    text = odd_documents.where("doc_id = 9").first().text
    plain = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
    assert plain == expected_ids(tokenizer, [text], 0)[0]


def test_empty_table(spark, odd_documents, tokenizer):
    folder = fresh_folder(spark, "empty")
    none = odd_documents.where("false")
    write_token_files(none, folder, tokenizer, end_id=0)
    assert read_token_files(spark, folder).count() == 0
    assert pack_documents(none, tokenizer, end_id=1).count() == 0


def test_jobs_over_stored_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").orderBy("doc_id").collect()
    folder = os.environ["TOKENIZER_DIR"]
    start = 0
    byte_ids = expected_ids(f"{folder}/byte_bpe_50k.json", [d.text for d in docs], 0)
    for row, doc, ids in zip(tokenized_documents(spark, small_tables).orderBy("doc_id").collect(), docs, byte_ids):
        assert row == (doc.doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    word_ids = dict(zip([d.doc_id for d in docs], expected_ids(f"{folder}/word_bpe_49k.json", [d.text for d in docs], 1)))
    pieces = packed_documents(spark, small_tables).collect()
    for p in pieces:
        ids = word_ids[p.doc_id]
        assert p.ids_crc32 == zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)]) and p.doc_tokens * 4 == len(ids)
    assert sum(p.length for p in pieces) * 4 == sum(map(len, word_ids.values()))
