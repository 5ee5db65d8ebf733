"""Token ids, SentencePiece spans, packing and token files against the libraries and exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from farelink.llm import packing, pieces, token_files
from farelink.llm.word_ids import WordEncoder, vocabulary_path
from farelink.plans.workspace import fresh_dir

WORDS = vocabulary_path(None, "word_bpe_49k.json")
PIECES = vocabulary_path(None, "piece_bpe_32k.model")

#: Made up for the test: contractions, composed and decomposed letters, odd blanks, special tokens, other scripts.
ODD = [
    "", " ", "it's we're 'super o'clock rock'n'roll", "É É İ K ſ ß ẞ ΣΑΣ.", "a\x85b\xa0c \x1c d\x00e",
    "<|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y", "12 3a4 ²³ ½", "日本語 テスト, 한국어.", "…», «foo» —bar—", "👍🏽 ok!!###",
    " two  blanks \n\n lines\t", "x" * 5000,
]


def _table(spark, texts, extra=""):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, sequence_id int").repartition(3)


def test_word_encoder_equals_the_tokenizer():
    tokenizer, encoder = Tokenizer.from_file(WORDS), WordEncoder(WORDS, max_known=10)
    for _ in range(2):
        for text, got in zip(ODD, encoder.encode([t.encode() for t in ODD])):
            assert np.frombuffer(got, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("window,open_windows", [(64, 3), (4096, 64)])
def test_pieces_cover_every_id_once(spark, window, open_windows):
    texts = [*ODD, None, *(f"word {i} " * (i % 90) for i in range(300)), "same text", "same text"]
    out = packing.pack(_table(spark, texts), WORDS, window=window, open_windows=open_windows, max_gap=2, merge_partitions=2).toPandas()
    tokenizer = Tokenizer.from_file(WORDS)
    for doc_id, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for p in out[out.doc_id == doc_id].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            assert list(p.ids) == ids[at : at + p.length].tolist()
            at += p.length
        assert at == len(ids)
    lengths = []
    for _, sequence in out.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        lengths.append(sequence.length.sum())
    assert max(lengths) <= window
    assert len(lengths) * window - sum(lengths) <= 2 * len(lengths) + 2 * window


def test_packing_nothing(spark):
    assert packing.pack(_table(spark, []), WORDS).count() == 0


def test_null_id_and_repeated_rows_are_packed(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    out = packing.pack(docs, WORDS).toPandas()
    assert out.doc_id.isna().sum() == 1 and (out.doc_id == 1).sum() == 2 and (out.length == 3).all()


def test_token_files_round_trip_and_order(spark):
    texts = [*ODD, None, "same", "same"]
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, texts), path, WORDS)
    rows = token_files.read_token_files(spark, path).toPandas().sort_values("doc_id")
    sums = token_files.checksums(token_files.read_token_files(spark, path)).toPandas().set_index("doc_id")
    tokenizer, before = Tokenizer.from_file(WORDS), 0
    for row, text in zip(rows.itertuples(), texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, list(row.ids)) == (before, len(ids), ids)
        assert sums.ids_crc32[row.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        before += len(ids)


def test_a_search_for_documents_reaches_the_orc_scan(spark):
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, ["a", "b", "c"]), path, WORDS)
    found = token_files.read_token_files(spark, path).where("doc_id = 1")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,1)" in plan and found.count() == 1


def test_pieces_equal_the_library_and_span_the_source(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = [*ODD, None]
    out = pieces.encode_pieces(_table(spark, texts), PIECES).toPandas().set_index("doc_id")
    for doc_id, text in enumerate(texts):
        row, source = out.loc[doc_id], (text or "").encode()
        assert list(row.ids) == library.encode(text or "")
        spans = list(zip(row.starts, row.ends))
        assert b"".join(source[a:b] for a, b in spans) == source
        for i, (a, b) in zip(row.ids, spans):
            piece = library.id_to_piece(int(i))
            if not piece.startswith("<0x"):
                assert source[a:b].decode().replace(" ", "▁") in (piece, piece.removeprefix("▁"))


def test_normaliser_follows_a_compiled_character_map():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    model = pieces.model_pb.ModelProto()
    model.ParseFromString(rules.serialized_model_proto())
    normalize = pieces.Normalizer(model.normalizer_spec)
    for text in ["ｱｲｳ ﬁ ½ ① é é　x", "  a  b ", "ﾊﾟ㌔ Ⅷ\t\n", "", " ", "plain"]:
        data, start, end = normalize(text.encode())
        assert data.decode() == rules.normalize(text)
        assert len(start) == len(end) == len(data) and (start <= end).all()
    data, start, end = normalize("aﬁb".encode())
    assert data == "▁afib".encode() and list(zip(start, end))[-3:] == [(1, 4), (1, 4), (4, 5)]
