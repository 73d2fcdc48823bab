"""Token ids of texts, word by word, for tokenizers that ignore white space.

Such a tokenizer (``word_bpe_49k.json`` is one) gives a text the ids of its words, one after
another, wherever the white space is.  So each different word has to be encoded
only once per task, and the work grows with the vocabulary of a partition, not with its length.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

END = "</w>"
# Words kept per task; the store is emptied when full, which costs time but changes no id.
STORED_WORDS = 500_000
# Texts whose new words are learnt at once, and those whose ids are put together at once.
PART_BYTES = 16 << 20
ROWS_AT_ONCE = 200


def default_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenizer_json(path: str) -> str:
    """Read a tokenizer file on the driver, so that executors need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordSplitter:
    """Cuts words into the pieces that byte-pair merges work on, as the tokenizer file prescribes."""

    def __init__(self, spec: str):
        settings = json.loads(spec)
        self.model = settings["model"]
        self.tokenizer = Tokenizer.from_str(spec)
        self.added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        ids = [self.tokenizer.encode(text, add_special_tokens=False).ids for text in ("a b", "a", " \n b \t")]
        if self.model["type"] != "BPE" or self.model["end_of_word_suffix"] != END or ids[0] != ids[1] + ids[2]:
            raise ValueError("a byte-pair tokenizer with word ends that ignores white space is needed")
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pieces = regex.compile(pattern + "| ").findall
        self._at_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")

    def plain(self, words: list[str]) -> list[str]:
        """Pieces of many Latin words, with a space between one word's and the next's.

        Latin letters are composed already, and their classes are the same in every
        Unicode version, so all words go through one pattern at once.
        """
        return self._pieces(" ".join(words).lower())

    def other(self, word: str) -> list[str | int]:
        """Pieces of any word, and the ids of added tokens that are spelled out in it."""
        found: list[str | int] = []
        for part in self._at_added.split(word):
            if part in self.added:
                found.append(self.added[part])
            else:
                normal = self.tokenizer.normalizer.normalize_str(part)
                split = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
                found += ["".join(map(_BYTE_OF.__getitem__, piece)).encode("latin-1").decode() for piece, _ in split]
        return found


# A tokenizer file shows each byte as one character: printable ones as themselves, the others from U+0100 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
STAND_IN = {**{b: chr(b) for b in _SHOWN},
            **{b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}}
_BYTE_OF = {shown: chr(byte) for byte, shown in STAND_IN.items()}
_NOT_PLAIN = re.compile("[\u0250-\U0010ffff<]").search
_GAP = b"\xff" * 4


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    ``encode_pieces`` gives the ids of many different pieces at once.
    """

    def __init__(self, splitter: WordSplitter, encode_pieces: Callable[[list[str]], Iterable[bytes]]):
        self._splitter, self._encode = splitter, encode_pieces
        self._fixed = {" ": _GAP, **{id_: id_.to_bytes(4, "little") for id_ in splitter.added.values()}}
        self._words: dict[str, bytes] = {"": b""}
        self._pieces: dict[str | int, bytes] = dict(self._fixed)

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text of a binary array, null as empty.

        Texts are encoded some megabytes at a time, since their words take several times their room.
        """
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + PART_BYTES, side="right")))
            yield from self._encode_part(texts.slice(start, end - start))
            start = end

    def _encode_part(self, texts: pa.Array) -> Iterator[bytes]:
        # Arrow splits at the six ASCII white-space characters and numbers the different words, so Python only sees each once.
        split = pc.ascii_split_whitespace(texts.fill_null(b"").cast(pa.large_string()))
        found = split.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._words) > STORED_WORDS:
            self._words, self._pieces = {"": b""}, dict(self._fixed)
        fresh = [word for word in words if word not in self._words]
        if fresh:
            self._learn(fresh)
        packed = [self._words[word] for word in words]
        ids = np.frombuffer(b"".join(packed), "<u4")
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        first = np.cumsum(lengths) - lengths
        places = found.indices.to_numpy(zero_copy_only=False)
        cuts = split.offsets.to_numpy() - split.offsets[0].as_py()
        for start in range(0, len(texts), ROWS_AT_ONCE):
            # Each word's ids, one word after another.
            within = cuts[start:start + ROWS_AT_ONCE + 1]
            at = places[within[0]:within[-1]]
            ends = np.concatenate([[0], np.cumsum(lengths[at])])
            taken = np.arange(ends[-1]) + np.repeat(first[at] - ends[:-1], lengths[at])
            data = ids[taken].tobytes()
            for one, other in pairwise((4 * ends[within - within[0]]).tolist()):
                yield data[one:other]

    def _learn(self, fresh: list[str]) -> None:
        plain: list[str] = []
        other: list[str] = []
        for word in fresh:
            (other if _NOT_PLAIN(word) else plain).append(word)
        pieces = self._splitter.plain(plain)
        for word in other:
            pieces += [" ", *self._splitter.other(word)]
        new = list(set(pieces).difference(self._pieces))
        self._pieces.update(zip(new, self._encode(new), strict=True))
        # No id has four bytes of 255, so the gaps between words split the ids again.
        ids = b"".join(map(self._pieces.__getitem__, pieces)).split(_GAP)
        if not plain:
            ids = ids[1:]
        self._words.update(zip([*plain, *other], ids, strict=True))
