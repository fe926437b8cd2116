"""Encoding many texts with a public tokenizer file, each distinct word once per worker.

Neither library merges across the white space at which texts are cut here, so
the ids of a text are the ids of its pieces in a row.  Words repeat, and
looking one up costs far less than encoding it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable
from struct import pack
from unicodedata import is_normalized

MEMO_ENTRIES = 350_000  # words used lately, and as many before them, that a memo keeps
WORD_MARK = "▁"
_PIECE = re.compile(r" *[^ ]+(?: +$)?")


def file_digest(data: bytes) -> str:
    """What names a tokenizer's version: the SHA-256 of its file."""
    return hashlib.sha256(data).hexdigest()


class SentencePieceEncoder:
    """Pieces of a SentencePiece model (.model)."""

    def __init__(self, data: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.size = self.model.get_piece_size()
        pieces = (self.model.id_to_piece(i) for i in range(self.size))
        self.cuts = not any(WORD_MARK in p.lstrip(WORD_MARK) for p in pieces)

    def split(self, text: str) -> list[str]:
        """Cut before each run of spaces; the model itself puts one space before what it encodes."""
        if not self.cuts or WORD_MARK in text:
            return [text]
        words = text.split(" ")
        if "" not in words:
            return words
        runs = _PIECE.findall(text)
        return runs[:1] + [r[1:] for r in runs[1:]] if runs else [text]

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return self.model.encode(pieces, num_threads=1)

    def encode_one(self, piece: str) -> list[int]:
        return self.model.encode(piece)


class _ByteLetters(dict):
    """How a byte-level model spells each character."""

    def __init__(self):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, letter: str) -> str:
        self[letter] = found = self.spell(letter)[0][0]
        return found


class JsonEncoder:
    """Ids of a tokenizer kept as JSON (.json).

    Most of the library's time goes into finding the words of a text by a pattern.  A
    word of letters, with a sign after it or not, needs no search.  It
    goes to the model's merges directly if that gives the same ids on some examples.
    """

    def __init__(self, data: bytes):
        import tokenizers

        self.model = tokenizers.Tokenizer.from_str(data.decode("utf-8"))
        self.merges = self.model.model
        self.size = self.model.get_vocab_size(with_added_tokens=True)
        self.direct = False
        step = json.loads(data).get("pre_tokenizer") or {}
        steps = step.get("pretokenizers", [step])
        drops = steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed"
        a, b, both, gap = self.encode(["a", "b", "a \nb", " \n"])
        self.cuts = drops and both == a + b and not gap
        self.letters = _ByteLetters()
        self.signs = dict(zip(["", *".,;:!?"], self._search(["", *".,;:!?"])))
        examples = ["a", "Hello", "don", "Straße.", "ÉTÉ,", "señor?", "中文", "Привет!", "ab;", "Ab:", "antidisestablishment"]
        self.direct = self.cuts and [self._merge(x) for x in examples] == self._search(examples)

    def split(self, text: str) -> list[str]:
        """Cut at spaces and line feeds if the tokenizer drops them anyway."""
        return text.replace("\n", " ").split(" ") if self.cuts else [text]

    def _search(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast(pieces, add_special_tokens=False)]

    def _merge(self, word: str) -> list[int] | None:
        """Ids of a word of letters and a sign after it; None for anything else."""
        last = word[-1:] if word[-1:] in self.signs else ""
        core = word[:len(word) - len(last)]
        lower = core.lower()
        # The library lower-cases each letter alone, but a sigma's form depends on its neighbours.
        if not lower.isalpha() or "Σ" in core or not (core.isascii() or is_normalized("NFC", core)):
            return None
        spelled = lower if lower.isascii() else "".join(map(self.letters.__getitem__, lower))
        return [token.id for token in self.merges.tokenize(spelled)] + self.signs[last]

    def encode(self, pieces: list[str]) -> list[list[int]]:
        if not self.direct:
            return self._search(pieces)
        found = [self._merge(p) for p in pieces]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(rest, self._search([pieces[i] for i in rest])):
            found[i] = ids
        return found

    def encode_one(self, piece: str) -> list[int]:
        ids = self._merge(piece) if self.direct else None
        return self.model.encode(piece, add_special_tokens=False).ids if ids is None else ids


class WordMemo(dict):
    """Encodes texts through a memo of pieces; ``keep`` makes the remembered value from ids."""

    def __init__(self, path: str, data: bytes, keep):
        super().__init__()
        self.encoder = SentencePieceEncoder(data) if path.endswith(".model") else JsonEncoder(data)
        self.keep = keep
        self.older: dict = {}

    def __missing__(self, piece: str):
        value = self.older.get(piece)
        if value is None:
            value = self.keep(self.encoder.encode_one(piece))
        self[piece] = value
        return value

    def values(self, texts: Iterable[str | None]):
        """For each text the list of its pieces' values; missing text counts as empty."""
        for text in texts:
            if len(self) > MEMO_ENTRIES:
                self.older = dict(self)
                self.clear()
            yield map(self.__getitem__, self.encoder.split(text or ""))


_memos: dict[tuple[str, str], WordMemo] = {}  # of this worker process, which runs many tasks


def _memo(path: str, data: bytes, kind: str, keep) -> WordMemo:
    key = file_digest(data), kind
    if key not in _memos:
        _memos[key] = WordMemo(path, data, keep)
    return _memos[key]


def count_memo(path: str, data: bytes) -> WordMemo:
    """A memo of token counts, kept while the process lives."""
    return _memo(path, data, "count", len)


def id_memo(path: str, data: bytes, dtype: str) -> WordMemo:
    """A memo of ids as bytes of the given number type, kept while the process lives."""
    kind = {"<u2": "H", "<u4": "I"}[dtype]
    return _memo(path, data, dtype, lambda ids: pack(f"<{len(ids)}{kind}", *ids))
