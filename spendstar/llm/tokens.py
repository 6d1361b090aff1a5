"""Token ids of texts, by a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
import re

import numpy as np
from tokenizers import Tokenizer

_SPACE = "\t-\r \x85\xa0  -     　"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_ONE_SPACE = re.compile(f" [^{_SPACE}]")
_SPACE_BYTE = "\u0120"  # how byte-level vocabularies write a space
CACHED_WORDS = 1_000_000


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def id_bits(vocabulary: str) -> int:
    """The bits that the largest id of a vocabulary file needs."""
    return max(1, (Tokenizer.from_file(vocabulary).get_vocab_size() - 1).bit_length())


class Encoder:
    """Encodes texts to little-endian 32-bit ids, each word once.

    Byte-level BPE never merges across the border between a word and the white space after it,
    so a text's ids are those of its words, each with the white space before it. Those of up to
    ``CACHED_WORDS`` words are remembered; beyond that the memory starts afresh. New words are
    encoded together, and told apart by the ids that begin with a space. Vocabularies
    with another way of splitting encode each text as a whole. As the tokenizers library does it,
    the name of a special token within a text gives that token.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(vocabulary)
        parts = json.loads(self.tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        self.by_word = (
            parts["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not any(self._crosses_words(t) for t in parts["added_tokens"])
        )
        ids = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(ids.values()) + 1, bool)
        self.opens_word[[i for token, i in ids.items() if token.startswith(_SPACE_BYTE)]] = True
        self.known: dict[str, bytes] = {}
        self.marks = {m: self._whole(m) for m in ".,"}

    @staticmethod
    def _crosses_words(token: dict) -> bool:
        """Whether an added token depends on more than the word that holds it, or ends in a mark."""
        return token["lstrip"] or token["rstrip"] or token["single_word"] or bool(re.search(rf"[{_SPACE}]|[.,]$", token["content"]))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``."""
        spaced = [w for w in words if _ONE_SPACE.match(w)]
        if spaced:
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(spaced)], add_special_tokens=False)[0].ids, "<u4")
            starts = np.flatnonzero(self.opens_word[ids])
            if len(starts) == len(spaced):
                data, ends = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
                self.known.update([(w, data[i:j]) for w, i, j in zip(spaced, ends[:-1], ends[1:], strict=True)])
                words = words.difference(spaced)
        self.known.update([(w, self._whole(w)) for w in words])

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (null: no ids), four bytes each."""
        if not text:
            return b""
        if not self.by_word:
            return self._whole(text)
        known, words = self.known, _PIECES.findall(text)
        if len(known) > CACHED_WORDS:
            known.clear()
        new = {w for w in words if w not in known}
        if new:
            marked = [w for w in new if w[-1] in self.marks and w[-2:-1].isalnum()]  # the mark is a piece of its own
            new.difference_update(marked)
            new.update([w[:-1] for w in marked if w[:-1] not in known])
            self._learn(new)
            known.update([(w, known[w[:-1]] + self.marks[w[-1]]) for w in marked])
        return b"".join([known[w] for w in words])


_encoders: dict[str, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """The Python worker's encoder for a vocabulary file, kept between tasks."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = Encoder(vocabulary)
    return _encoders[vocabulary]
