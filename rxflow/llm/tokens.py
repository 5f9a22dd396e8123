"""Token ids of whole texts by a ``tokenizers`` file, faster than that library alone gives them."""

from __future__ import annotations

import json
import os

import numpy as np
import regex
import tiktoken

# How byte-level tokenizers split a text into words.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Exactly the ids that a byte-pair tokenizer file gives for whole texts.

    Texts of Latin-1 characters without control strings, for which no
    normalisation beyond lower case matters, go through tiktoken with the
    file's own vocabulary: merging by the rank of the result gives the same
    ids at a fraction of the cost.  All others, and tokenizers that are
    neither byte-level nor drop white space, go through ``tokenizers``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        split, suffix = rules["pre_tokenizer"], rules["model"]["end_of_word_suffix"]
        self.control = [t["content"].encode() for t in rules["added_tokens"]]
        self.words = None
        if split["type"] == "ByteLevel" and rules["normalizer"] is None and not suffix:
            pattern = BYTE_LEVEL_WORDS
        elif split["type"] == "Sequence" and suffix and {"type": "Lowercase"} in rules["normalizer"]["normalizers"]:
            # White space is dropped, so a space can stand for the mark at a word's end.
            self.words, pattern = regex.compile(split["pretokenizers"][0]["pattern"]["Regex"]), "[^ ]+ "
        else:
            self.fast = None
            return
        letters = byte_letters()
        ranks = {}
        for token, rank in rules["model"]["vocab"].items():
            if token.encode() not in self.control:
                ends = bool(suffix) and token.endswith(suffix)
                ranks[bytes(letters[c] for c in (token.removesuffix(suffix) if ends else token)) + b" " * ends] = rank
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [self._encode(t) for t in texts]

    def _encode(self, text: bytes) -> bytes:
        decoded = text.decode("utf-8", "replace")
        if self.fast is not None and _latin(decoded) and not any(c in text for c in self.control):
            words = decoded if self.words is None else " ".join([*self.words.findall(decoded.lower()), ""])
            try:
                return self.fast.encode_to_numpy(words, disallowed_special=()).astype("<u4").tobytes()
            except ValueError:  # very long white space overflows its stack
                pass
        return np.array(self.tokenizer.encode(decoded, add_special_tokens=False).ids, "<u4").tobytes()


def _latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, mapped back to the byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    letters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


_encoders: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept for later tasks of the same Python worker."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
