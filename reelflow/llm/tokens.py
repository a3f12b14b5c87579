"""Token ids of whole texts, from a public tokenizer file.

A byte-level BPE first splits a text into words with a fixed pattern and then
encodes each word on its own, so the ids of a text are the ids of its words in
a row.  ``TokenEncoder`` uses this: it cuts a text where white space follows
other characters, always a word border of that pattern, and encodes each
distinct piece once.  Other kinds of tokenizer encode the text as it is.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelflow.llm.storage import kept_between_tasks

# Characters with Unicode's White_Space property: what the split pattern calls white space.
SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Marks a piece that is encoded as it stands; a lone surrogate, so no text contains it.
_BARE = "\ud800"
# Letters by any version of Unicode.
_LETTERS = "[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0400-\u0481]+"
_PLAIN = re.compile(f"[\n{_BARE}]?{_LETTERS}")
# Letters, perhaps after a line end, and the ASCII punctuation after them.
_ENDED = f"^(?P<letters>\n?{_LETTERS})(?P<end>[!-/:-@\\[-`{{-~]+)$"
# Pieces between spaces with white space at an end, besides the line end that a piece may begin with.
_UNEVEN = f"^\n?([{SPACES.replace("\n", "")}]|$)|[{SPACES}]$"
# Pieces that need no more than a space or line end before them.
_ONE_SPACE = f"^[ \n][^{SPACES}]"
_AT_ONCE = 5_000
_PIECES = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + n) for n, byte in enumerate(others)}


# For words joined by line ends, which stay.
_SYMBOLS = byte_symbols() | {ord("\n"): "\n"}


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _splits_at_spaces(config: dict) -> bool:
    pre = config.get("pre_tokenizer") or {}
    added = [t for t in config.get("added_tokens") or []
             if t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])]
    return (config.get("normalizer") is None and not added and pre.get("type") == "ByteLevel"
            and pre.get("use_regex", True) and not pre.get("add_prefix_space", True))


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    ``remembered`` bounds the number of pieces whose ids are kept between
    batches; further pieces are encoded again in each batch.
    """

    def __init__(self, path: str, remembered: int = 200_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self._by_piece = _splits_at_spaces(config)
        self._added_words = any(t["content"][:1].isalpha() for t in config.get("added_tokens") or [])
        self._known: dict[str, bytes] = {}
        self._remembered = remembered

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes, four per id; a missing text is an empty one."""
        texts = [text or "" for text in texts]
        if not self._by_piece or not texts:
            return self._encode_whole(texts)
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n"), " ")
        coded = split.flatten().dictionary_encode()
        starts, codes = split.offsets.to_numpy(), coded.indices.to_numpy().copy()
        uneven = pc.match_substring_regex(coded.dictionary, _UNEVEN)
        in_uneven = np.logical_or.reduceat(uneven.to_numpy(zero_copy_only=False)[codes], starts[:-1])
        # A text's first piece has no space before it.
        firsts = [_BARE + piece for piece in _strings(coded.dictionary.take(pa.array(codes[starts[:-1]])))]
        codes[starts[:-1]] = np.arange(len(firsts)) + len(uneven)
        even = pc.if_else(uneven, pa.scalar(".", pa.large_string()), coded.dictionary)  # texts with uneven pieces are split anew
        ids = np.concatenate([self._ids_of_column(even), self._ids(firsts)])
        anew = iter(self._encode_uneven([text for text, split_anew in zip(texts, in_uneven) if split_anew]))
        found = [next(anew) if split_anew else b"".join(ids[codes[start:end]].tolist())
                 for split_anew, (start, end) in zip(in_uneven, pairwise(starts.tolist()))]
        for piece in list(islice(reversed(self._known), max(0, len(self._known) - self._remembered))):
            del self._known[piece]
        return found

    def _encode_uneven(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that have white space other than single spaces and line ends between words."""
        split = [_PIECES.findall(text) for text in texts]
        coded = pa.array([piece for pieces in split for piece in pieces], pa.large_string()).dictionary_encode()
        one_space = pc.match_substring_regex(coded.dictionary, _ONE_SPACE)
        ids, mask = np.empty(len(one_space), object), one_space.to_numpy(zero_copy_only=False)
        ids[mask] = self._ids_of_column(pc.replace_substring_regex(coded.dictionary.filter(one_space), "^ ", ""))
        ids[~mask] = self._ids([_BARE + piece for piece in _strings(coded.dictionary.filter(pc.invert(one_space)))])
        every = iter(ids[coded.indices.to_numpy()].tolist())
        return [b"".join(islice(every, len(pieces))) for pieces in split]

    def _ids_of_column(self, pieces: pa.Array) -> np.ndarray:
        """Ids of each piece; ASCII punctuation after letters is a word of its own."""
        if self._added_words:
            return self._ids(_strings(pieces))
        letters, ends = pc.extract_regex(pieces, _ENDED).flatten()
        words = pc.coalesce(letters, pieces).dictionary_encode()
        ids = self._ids(_strings(words.dictionary))[words.indices.to_numpy()]
        ended = ends.is_valid().to_numpy(zero_copy_only=False)
        ends = ends.drop_null().dictionary_encode()
        ids[ended] += self._ids([_BARE + end for end in _strings(ends.dictionary)])[ends.indices.to_numpy()]
        return ids

    def _ids(self, pieces: list[str]) -> np.ndarray:
        """Ids of each piece, of which only new ones are encoded."""
        known = self._known
        new = list({piece for piece in pieces if piece not in known})
        if new:
            known.update(zip(new, self._encode_pieces(new)))
        ids = np.empty(len(pieces), object)
        ids[:] = list(map(known.__getitem__, pieces))
        return ids

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece.  The library takes far longer for many short texts than for one long one.

        Pieces of plain letters are words already, so its model takes them without the split pattern.
        Others are joined by line ends.  A line end is always a word and a token of its own there,
        since no joined piece has one or has white space at its ends but for the space it begins with.
        """
        plain = [] if self._added_words else [piece for piece in pieces if _PLAIN.fullmatch(piece)]
        text = "\n".join([written(piece).removeprefix("\n") for piece in plain])
        words = text.encode().decode("latin-1").translate(_SYMBOLS).split("\n")
        tokenize = self._model.tokenize
        line_end = self._encode_whole(["\n"])[0]
        ids = {piece: (line_end if piece[0] == "\n" else b"") + array("I", [token.id for token in tokenize(word)]).tobytes()
               for piece, word in zip(plain, words)}
        even = [piece for piece in pieces if piece not in ids and not _uneven(piece) and "\n" not in piece[1:]]
        for at in range(0, len(even), _AT_ONCE):
            joined = even[at:at + _AT_ONCE]
            text = "\n".join([written(piece).removeprefix("\n") for piece in joined])
            found = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = [*np.flatnonzero(found == np.frombuffer(line_end, np.uint32)[0]).tolist(), len(found)]
            every, start = found.tobytes(), 0
            for piece, end in zip(joined, ends, strict=True):
                ids[piece] = (line_end if piece[0] == "\n" else b"") + every[4 * start:4 * end]
                start = end + 1
        others = [piece for piece in pieces if piece not in ids]
        ids.update(zip(others, self._encode_whole([written(piece) for piece in others])))
        return [ids[piece] for piece in pieces]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; few at once, since the library's results take far more memory than the ids."""
        return [array("I", one.ids).tobytes() for at in range(0, len(texts), _AT_ONCE)
                for one in self._tokenizer.encode_batch_fast(texts[at:at + _AT_ONCE], add_special_tokens=False)]


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


def _uneven(piece: str) -> bool:
    """Whether white space at an end of the piece may belong together with white space beside it."""
    inner = piece[1:] if piece[:1] in ("\n", _BARE) else piece
    return not inner or inner[0].isspace() or inner[-1].isspace()


def written(piece: str) -> str:
    if piece[0] == _BARE:
        return piece[1:]
    return piece if piece[0] == "\n" else " " + piece


@lru_cache(maxsize=2)
def token_encoder(path: str, remembered: int = 200_000) -> TokenEncoder:
    """One encoder for each Python worker, kept between tasks until the worker gets other work."""
    return TokenEncoder(path, remembered)


kept_between_tasks(token_encoder.cache_clear)
