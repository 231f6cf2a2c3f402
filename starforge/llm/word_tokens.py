"""Fast token ids for byte-pair vocabularies with marked word ends.

Such tokenizers lower-case a text, drop white space, split it into words and
merge bytes within each word, the last of which is marked. The same merges
are made here by a faster library: words are parted by zero bytes, and a token
that ends a word is one that ends with a zero byte. Most texts are split with
array operations; texts for which this might differ go to the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

LETTER, DIGIT, SPACE, MARK = 0, 1, 2, 3
# ASCII characters by kind; bytes of other characters count as letters.
_KIND = np.array([LETTER if b >= 128 or chr(b).isalpha() else DIGIT if 48 <= b < 58 else SPACE if b in (9, 10, 11, 12, 13, 32) else MARK for b in range(256)], np.uint8)
# Anything but ASCII and Latin letters, zero bytes, and what may begin a special token.
_UNUSUAL = re.compile("[^\x01-\x7FÀ-ÖØ-öø-ɏ]|<\\|")
# Endings that are words of their own after an apostrophe.
_ENDINGS = {b"s", b"t", b"m", b"d", b"re", b"ve", b"ll"}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_END = "</w>"


def part_words(text: str) -> str:
    """A lower-case text of usual characters with a zero byte after every word and none of its white space."""
    data = np.frombuffer(text.encode(), np.uint8)
    kind = _KIND[data]
    # A word ends where the kind changes, and after every digit.
    ends = np.append((kind[1:] != kind[:-1]) | (kind[1:] == DIGIT), True)
    for at in np.flatnonzero(data == 39).tolist():
        if at and kind[at - 1] == MARK:
            continue
        for length in (1, 2):
            if at + length < len(data) and data[at + 1 : at + 1 + length].tobytes() in _ENDINGS:
                ends[at], ends[at + length] = False, True
    solid = kind != SPACE
    ends &= solid
    places = np.cumsum(solid) + np.cumsum(ends) - ends - 1
    parted = np.zeros(int(solid.sum() + ends.sum()), np.uint8)
    parted[places[solid]] = data[solid]
    return parted.tobytes().decode()


class WordTokens:
    """Ids of texts by a tokenizer file of this kind."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        if model.get("end_of_word_suffix") != _END or _WORD_PATTERN not in json.dumps(described["pre_tokenizer"]).replace("\\\\", "\\"):
            raise ValueError(f"{path} is no byte-pair vocabulary with marked word ends")
        # Byte-level vocabularies write bytes without a visible character as those from 256 on.
        visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
        special = {token["content"] for token in described["added_tokens"]}
        # Ids rise in the order in which the vocabulary merges.
        ranks, ids = {}, []
        for token, number in sorted(model["vocab"].items(), key=lambda item: item[1]):
            body = bytes(byte_of[c] for c in token.removesuffix(_END)) + b"\0" * token.endswith(_END) if token not in special else b""
            if body and body not in ranks:
                ranks[body] = len(ids)
                ids.append(number)
        self.ids = np.array(ids, "<u4")
        self.merged = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        lower = text.lower()
        if _UNUSUAL.search(lower) or "İ" in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        found = self.merged.encode_ordinary(part_words(lower)) if lower else []
        return self.ids[np.array(found, np.int64)].tobytes()
