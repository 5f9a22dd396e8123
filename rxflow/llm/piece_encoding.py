"""SentencePiece BPE encoding by backtracking over longest matches, and decoding."""

from __future__ import annotations

import re
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxflow.llm.texts import map_batches, text_rows

MEMO_WORDS = 1_000_000  # words remembered in one Python worker (about 200 MB)
SPACE = "▁"
MARK = SPACE.encode()
SPACED_WORD = re.compile(rb" +[^ ]*")


def encode_pieces(documents: DataFrame, model: str, end: bool = True) -> DataFrame:
    """(doc_id, ids array<int>): the ids that the sentencepiece library gives each text, without sampling.

    ``model`` is a BPE model file with byte fallback and no normalisation.
    ``end`` appends the model's end id.  A null text is encoded like an empty one.
    """

    def start():
        encoder = piece_encoder(model)
        last = np.array([encoder.end_id] if end else [], "<i4").tobytes()

        def step(batch):
            ids = [found + last for found in encoder.encode([t or b"" for t in batch.column(1).to_pylist()])]
            return [batch.column(0), id_lists(ids)]

        return step

    return map_batches(text_rows(documents), start, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, text): the text that the library decodes from ``ids`` (null: none)."""

    def start():
        processor = piece_encoder(model).processor

        def step(batch):
            ids = batch.column(1)
            values, ends = ids.values.to_numpy(), ids.offsets.to_numpy().tolist()
            return [batch.column(0), ids, [processor.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])]]

        return step

    return map_batches(encoded.select("doc_id", "ids"), start, "doc_id long, ids array<int>, text string")


def id_lists(ids: list[bytes]) -> pa.Array:
    """Arrow lists from packed 32-bit integers."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


class PieceEncoder:
    """Encodes each different word once.

    No piece holds a space after another character, so a run of spaces with
    the word behind it is encoded apart from the rest.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = processor = SentencePieceProcessor(model_file=path)
        self.end_id = processor.eos_id()
        names = range(processor.get_piece_size())
        special = (processor.is_control, processor.is_unknown, processor.is_byte, processor.is_unused)
        self.ids = {processor.id_to_piece(i): i for i in names if not any(test(i) for test in special)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces of this model span words")
        self.order = {piece: -processor.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge(piece) == [piece]:  # others never come out of merging
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.together: dict[tuple[str, str], bool] = {}
        self.words = Words(self)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.words) > MEMO_WORDS:
            self.words.clear()
        known, found = self.words.__getitem__, []
        for text in texts:
            text = text.replace(MARK, b" ")  # the library tells no difference
            if b"  " in text or text[:1] == b" " or text[-1:] == b" ":
                # A word behind one space is known by itself, behind several together with them.
                words = [w if w[1:2] in (b" ", b"") else w[1:] for w in SPACED_WORD.findall(b" " + text)]
            else:
                words = text.split(b" ") if text else []
            found.append(b"".join(map(known, words)))
        return found

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by joining the best adjacent pair, leftmost first, until none is left."""
        parts = list(text)
        while True:
            pairs = [(self.order[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.order]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' text anew gives the same two pieces."""
        known = self.together.get((left, right))
        if known is None:
            if len(self.together) > MEMO_WORDS:
                self.together.clear()
            known = self.together[left, right] = self.merge(left + right) == [left, right]
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of the one sequence of pieces in which every two neighbours fit.

        Takes the longest piece at each position, a shorter one where it does
        not fit or leads to a position known to fail, and steps back where
        none is left.  Characters in no piece become bytes.  Where the longest
        matches from left to right all fit, they are that sequence.
        """
        longest = [piece for _, piece in self.automaton.iter_long(word)]
        if "".join(longest) == word and all(map(self.fits, longest, longest[1:])):
            return [self.ids[piece] for piece in longest]
        matches: list[list[str]] = [[] for _ in word]
        for last, piece in self.automaton.iter(word):
            matches[last + 1 - len(piece)].append(piece)  # shorter pieces end earlier and come first
        found: list[str] = []
        at, failed, limit = 0, 0, 0
        while at < len(word):
            if not matches[at]:  # no piece reaches over this character
                found.append(word[at])
                at, limit = at + 1, 0
                continue
            before = found[-1] if found and found[-1] in self.ids else None
            for piece in reversed(matches[at]):
                if (not limit or len(piece) < limit) and not failed >> (at + len(piece)) & 1 and (before is None or self.fits(before, piece)):
                    found.append(piece)
                    at, limit = at + len(piece), 0
                    break
            else:
                failed |= 1 << at
                limit = len(found.pop())
                at -= limit
        return [i for piece in found for i in ([self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()])]


class Words(dict):
    """Packed ids of words, without the one space before them; encodes those it does not know."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace").replace(" ", SPACE)
        ids = self.encoder.encode_word(text if text[:1] == SPACE else SPACE + text)
        self[word] = packed = pack("<%di" % len(ids), *ids)
        return packed


_encoders: dict[str, PieceEncoder] = {}


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, kept for later tasks of the same Python worker."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
