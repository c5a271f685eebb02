"""Token ids of whole texts, fast enough for corpora full of rare words."""

from __future__ import annotations

import os
import re

import numpy as np

#: Words remembered by each task, about 200 bytes each.
REMEMBERED_WORDS = 400_000
#: Plain Latin letters, whose lower-case form and spelling in bytes don't depend on their neighbours, and the marks after them.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")


class _Spelling(dict):
    """Code point to the characters that stand for its bytes in a byte-level vocabulary."""

    def __init__(self, pre_tokenizer):
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = self.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class _Words(dict):
    """Word to its ids as bytes, encoded when first met."""

    def __init__(self, tokenizer, id_type: str):
        self.whole = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, id_type).tobytes()
        self.tokenize = tokenizer.model.tokenize
        self.spelling = _Spelling(tokenizer.pre_tokenizer)
        self.as_bytes = [i.tobytes() for i in np.arange(tokenizer.get_vocab_size()).astype(id_type)]
        self.lower_case = self.whole("ÀB") == self.whole("àb")

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word) if self.lower_case else None
        if not plain:
            ids = self.whole(word)
        elif plain[2] or not word.islower():
            ids = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        else:
            spelled = word if word.isascii() else word.translate(self.spelling)
            ids = b"".join([self.as_bytes[t.id] for t in self.tokenize(spelled)])
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file; ids come back as little-endian bytes.

    A tokenizer that drops white space gives each word between spaces or line breaks the same ids everywhere, so
    words are encoded once and remembered. Any other tokenizer encodes each text as a whole.
    """

    def __init__(self, path: str, id_type: str = "<u4"):
        from tokenizers import Tokenizer

        self.words = _Words(Tokenizer.from_file(path), id_type)
        parts = [self.words.whole(t) for t in ("It's", "öfter,", "1st", "It's öfter,  1st")]
        self.by_word = b"".join(parts[:3]) == parts[3]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        if not self.by_word:
            return self.words.whole(text or "")
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, (text or "").replace("\n", " ").split(" ")))


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the lower-casing word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_type(path: str) -> str:
    """The smallest little-endian type that holds every id of a tokenizer file."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"
