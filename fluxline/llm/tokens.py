"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Sequence

from fluxline.llm.shared import worker_cache

CHUNK = re.compile(r"\s*\S+|\s+")
# White space to Python but not to the tokenizers' patterns: such texts are encoded whole.
SEPARATORS = re.compile("[\x1c-\x1f]")
# A word of Latin letters alone, which no tokenizer pattern splits.
LATIN_WORD = re.compile(" ?[A-Za-zªµºÀ-ÖØ-öø-įı-ɏ]+")


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: its own if visible, else the next free one."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [x for x in range(0x100) if x not in visible]
    return {x: chr(x) for x in visible} | {x: chr(0x100 + i) for i, x in enumerate(hidden)}


class WordIds(dict):
    """Token ids by word, as little-endian unsigned 32-bit integers; a missing word is encoded when asked for.

    A word stays among the ``earlier`` ones until it is asked for again, so words
    that occur once do not push out the others.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        # A plain word reaches the merges as it is, or in lower case without its space.
        forms = (str, lambda word: word.strip().lower())
        self.form = next((f for f in forms if all(self.merged(f(x)) == self.split(x) for x in (" Word", "Übung"))), None)
        # Whether a line break and the word behind it are encoded apart.
        self.breaks = all(self.split("\n" + x) == self.split("\n") + self.split(x) for x in ("Word", "übung"))
        self.earlier: dict[str, bytes] = {}

    def merged(self, word: str) -> list[int]:
        letters = word.replace(" ", self.letters[0x20]) if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return [x.id for x in self.merge(letters)]

    def split(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, text: str) -> bytes:
        ids = self.merged(self.form(text)) if self.form and LATIN_WORD.fullmatch(text) else self.split(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, chunk: str) -> bytes:
        ids = self.earlier.pop(chunk, None)
        if ids is not None:
            self[chunk] = ids
            return ids
        word = chunk.rstrip(".,")
        # In lower case, İ ends in a mark that would join the full stop.
        if word != chunk and word[-1:].isalpha() and word[-1] < "ɐ" and word[-1] != "İ":
            ids = self[word] + self[chunk[len(word):]]
        elif self.breaks and chunk[0] == "\n" and LATIN_WORD.fullmatch(chunk, 1) and chunk[1] != " ":
            ids = self["\n"] + self.encode(chunk[1:])
        else:
            ids = self.encode(chunk)
        self.earlier[chunk] = ids
        return ids

    def forget(self, keep: int) -> None:
        """Drop the new words if they are more than ``keep``; if the others are, they count as new."""
        if len(self) > keep:
            self.earlier = dict(self)
            self.clear()
        elif len(self.earlier) > keep:
            self.earlier.clear()


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file into little-endian unsigned 32-bit ids.

    The tokenizers used here split a text at every start of white space
    before they merge characters.  A text's ids are therefore the ids of its
    words (each with the white space before it) in order, and those of a
    repeated word come from a dictionary.  It holds about twice ``keep`` words,
    and those in use outlast the others.
    """

    def __init__(self, path: str, keep: int = 250_000):
        self.keep = keep
        self.known = WordIds(path)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        self.known.forget(self.keep)
        ids_of = self.known.__getitem__
        return [
            b"" if not x else self.known.encode(x) if SEPARATORS.search(x) else b"".join(map(ids_of, CHUNK.findall(x)))
            for x in texts
        ]


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file."""
    return worker_cache(f"encoder {path}", lambda: TextEncoder(path))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
