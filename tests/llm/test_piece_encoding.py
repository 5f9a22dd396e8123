import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from rxflow.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up: runs of spaces, other white space, control strings, scripts and characters without a piece.
PARTS = [" ", " ", " ", "  ", "   ", "\n", "\t", "\x00", "▁", "the", "ing", "token", "s", "aaa", "é", "日本語", "🙂", "①", "</s>", "<0x0A>", "...", "1234"]


def _texts(count):
    rng = random.Random(8)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(1, 20))) for _ in range(count)]
    letters = ["".join(rng.choices("aeinrst", k=rng.randint(1, 40))) for _ in range(count)]
    return ["", " ", "  ", "a ", " a", " " * 40, "a" * 3000, *mixed, *letters]


def test_ids_equal_those_of_the_library(spark, small_dir):
    texts = _texts(4000) + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    found = PieceEncoder(MODEL).encode([t.encode() for t in texts])
    expected = SentencePieceProcessor(model_file=MODEL).encode(texts, num_threads=1)
    wrong = [t for t, a, b in zip(texts, found, expected) if np.frombuffer(a, "<i4").tolist() != b]
    assert not wrong


def test_documents_are_encoded_and_decoded(spark):
    texts = [None, *_texts(40), "twice", "twice"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = SentencePieceProcessor(model_file=MODEL)
    for row in decode_pieces(encode_pieces(docs, MODEL), MODEL).collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert (row.ids, row.text) == (ids, library.decode(ids))
    assert decode_pieces(encode_pieces(docs.limit(0), MODEL), MODEL).count() == 0
