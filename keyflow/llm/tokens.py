"""Token ids of whole texts, found once for each distinct word.

Tokenizer files are read where the job starts and travel to the tasks as bytes, so executors need no
folder of their own.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

Encoder = Callable[[list[str]], Iterable[list[int]]]
KNOWN = 400_000  # words whose ids a task remembers

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = True
_MARK[48:58] = _MARK[65:91] = _MARK[97:123] = False
_MARK[ord("|")] = False  # stands in names of special tokens, which are tokens as a whole

# Byte-level tokenizers write printable bytes as the character of that number and the others, in order, as those from 256.
_OTHER = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or b >= 174)]
_SIGNS = [chr(256 + _OTHER.index(b)) if b in _OTHER else chr(b) for b in range(256)]


@functools.lru_cache(maxsize=4)
def load(content: bytes, specials_are_text: bool = False) -> tokenizers.Tokenizer:
    """The tokenizer of a JSON file. With ``specials_are_text``, names of special tokens have no meaning in texts."""
    found = tokenizers.Tokenizer.from_buffer(content)
    found.encode_special_tokens = specials_are_text
    return found


def _is_latin(word: str) -> bool:
    """Whether a word is of Latin letters alone, which tokenizers neither split nor compose."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0250")


def _signs(word: str) -> str:
    """A word as byte-level tokenizers write it."""
    return word if word.isascii() else "".join([_SIGNS[b] for b in word.encode()])


def lower_case_words(content: bytes) -> Encoder:
    """Ids of words by a tokenizer that lowers case, drops white space and parts letters from marks."""
    tokenizer = load(content)

    def encode(word: str) -> list[int]:
        plain = word.strip(" ").lower()
        if _is_latin(plain):  # one word for the model, with nothing left to split or replace
            return [t.id for t in tokenizer.model.tokenize(_signs(plain))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return functools.partial(map, encode)


def byte_words(content: bytes) -> Encoder:
    """Ids of words, with the space before them, by a byte-level tokenizer."""
    tokenizer = load(content, True)

    def encode(word: str) -> list[int]:
        if word[:1] == " " and _is_latin(word[1:]):
            return [t.id for t in tokenizer.model.tokenize(_SIGNS[32] + _signs(word[1:]))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return functools.partial(map, encode)


@functools.lru_cache(maxsize=4)
def load_pieces(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def piece_words(content: bytes) -> Encoder:
    """Ids of words by a sentence-piece tokenizer, which itself adds the space before them; none for a word it can't spell."""
    processor = load_pieces(content)
    values, space = piece_values(processor), [processor.piece_to_id("\u2581")]

    def encode(words: list[str]) -> list[list[int]]:
        found = [ids or space for ids in processor.encode([word[1:] for word in words], num_threads=1)]
        if b"".join(map(values.__getitem__, chain.from_iterable(found))) == "".join(words).encode():
            return found
        return [ids if b"".join([values[i] for i in ids]) == word.encode() else [] for word, ids in zip(words, found)]

    return encode


def byte_values(tokenizer: tokenizers.Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer."""
    entries, of = tokenizer.get_vocab(), {sign: b for b, sign in enumerate(_SIGNS)}
    return [bytes(map(of.get, word)) for word in sorted(entries, key=entries.get)]


def piece_values(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentence-piece tokenizer."""
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace("\u2581", " ").encode() for i, name in enumerate(names)]


def gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``rows`` of a list array, joined, and the offsets between them."""
    lengths = np.diff(offsets)[rows]
    out = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(out[-1]) + np.repeat(offsets[:-1][rows] - out[:-1], lengths)], out


def encode(data: np.ndarray, offsets: np.ndarray, encoder: Encoder, known: dict[str, bytes],
           marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, joined, and the texts' offsets. ``known`` keeps words from call to call.

    Texts are cut before each space that follows a printable character and, with ``marks``, between a letter and a
    following mark, where these are ASCII or the letters from À to ÿ. No token reaches across such a cut.
    """
    accented = np.append(False, data[:-1] == 0xC3)[:len(data)]
    printable, letter = accented | (data > 32) & (data < 127), accented & (data != 0x97) & (data != 0xB7) | _LETTER[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = printable[:-1] & (data[1:] == 32)
    if marks:
        cut[1:-1] |= letter[:-1] & _MARK[data[1:]]
    cut[offsets] = True
    at = np.flatnonzero(cut)
    words = pa.Array.from_buffers(
        pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    distinct = words.dictionary.to_pylist()
    if len(known) > KNOWN:
        known.clear()
    new = [word for word in distinct if word not in known]
    known.update(zip(new, [array("I", ids).tobytes() for ids in encoder(new)]))
    found = [known[word] for word in distinct]
    ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found], dtype=np.int64)])
    ids, ends = gather(np.frombuffer(b"".join(found), np.uint32), ends, words.indices.to_numpy())
    return ids, ends[np.searchsorted(at, offsets)]
