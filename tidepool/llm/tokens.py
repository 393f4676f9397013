"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tidepool.llm.words import Words, find_words

#: How the supported vocabulary splits text into pieces; white space is dropped.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words made of these pieces need no full text preparation: letters, single digits, marks
#: other than an apostrophe or "<", which may begin a contraction or a special token.
PIECE = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:;=-@\[-`{-~]+")
PLAIN = re.compile(r"(?:[a-zß-öø-ÿ]|[0-9]|[!-&(-/:;=-@\[-`{-~])+")


class WordEncoder:
    """Encodes words with a tokenizer file whose pieces never span white space.

    The ids of a text are then those of its words in a row, so a word is encoded
    once and remembered (up to a bound). ``path`` defaults to the word-end BPE
    file in the folder that TOKENIZER_DIR names, on the machine that encodes."""

    REMEMBERED = 100_000

    def __init__(self, path: str | None = None):
        self.path = path
        self.tokenizer = None

    def __getstate__(self):
        return {"path": self.path, "tokenizer": None}

    def load(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        path = self.path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        self.tokenizer = Tokenizer.from_file(path)
        described = json.loads(self.tokenizer.to_str())
        if '"Lowercase"' not in json.dumps(described["normalizer"]):
            raise ValueError(f"{path}: only tokenizers that lower-case can encode word by word")
        self.quick = SPLIT in [
            p.get("pattern", {}).get("Regex") for p in (described["pre_tokenizer"] or {}).get("pretokenizers", [])
        ]
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: spell.pre_tokenize_str(chr(c))[0][0] for c in (*range(0xDF, 0xF7), *range(0xF8, 0x100))}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[int, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            tokens = self.tokenizer.model.tokenize(piece if piece.isascii() else piece.translate(self.letters))
            ids = np.array([t.id for t in tokens], "<u4").tobytes()
            if len(self.pieces) < self.REMEMBERED:
                self.pieces[piece] = ids
        return ids

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit numbers."""
        if self.tokenizer is None:
            self.load()
        found: list[bytes] = []
        hard: list[int] = []
        for k, word in enumerate(words):
            low = word.lower()
            if self.quick and PLAIN.fullmatch(low):
                found.append(self._piece(low) if low.isalpha() else b"".join(map(self._piece, PIECE.findall(low))))
            else:
                found.append(b"")
                hard.append(k)
        if hard:
            encoded = self.tokenizer.encode_batch_fast([words[k] for k in hard], add_special_tokens=False)
            for k, e in zip(hard, encoded, strict=True):
                found[k] = np.array(e.ids, "<u4").tobytes()
        return found

    def texts(self, texts: pa.Array) -> tuple[Words, list[bytes], np.ndarray]:
        """The texts' words, the ids of each distinct word, and which of these each word is."""
        if self.tokenizer is None:
            self.load()
        words = find_words(texts)
        hashes, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        ids = [self.words.get(h) for h in hashes.tolist()]
        new = [k for k, x in enumerate(ids) if x is None]
        for k, x in zip(new, self.encode([words.text(first[k]) for k in new]), strict=True):
            ids[k] = x
            if len(self.words) < self.REMEMBERED:
                self.words[int(hashes[k])] = x
        return words, ids, back
