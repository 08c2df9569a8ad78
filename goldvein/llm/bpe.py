"""Byte-pair encoding and decoding with an existing vocabulary.

A pre-token is encoded by dynamic programming over its prefixes. Merging is
deterministic, so every prefix has exactly one encoding and therefore one last
token. A suffix automaton over the vocabulary, built as far as the texts need
it, lists the tokens that end at a position; the one that is compatible with the
last token of the prefix before it is stored, for each prefix on which the whole
depends, and following the stored tokens back gives the ids.

``token_ids``, ``decoded_text`` and ``round_trip`` are column functions, so all other columns,
whatever their names, pass through untouched. A null text is an empty text and
has no ids; a null list of ids decodes to an empty text.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from goldvein.llm.sizes import bound_batches

PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Encoded words, and half of the token pairs, that a Python worker remembers before it starts anew.
CACHE_SIZE = 150_000
#: Texts that are held as words at once, and rows whose results are held at once.
TEXTS_AT_ONCE, ROWS_AT_ONCE = 50, 500


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(shifted)) for b in range(256)]


class Decoder:
    """Decoder for one byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        to_byte = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self._bytes = {
            i: bytes(to_byte[c] for c in t) for t, i in model["model"]["vocab"].items() if t not in special
        } | {i: t.encode() for t, i in special.items()}

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


class Encoder:
    """Encoder for one byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self._to_letters = dict(enumerate(byte_letters()))
        vocabulary: dict[str, int] = model["model"]["vocab"]
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self._special = special
        self._special_split = re.compile(
            "(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")"
        ) if special else None
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self._ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self._letters_of = {i: t for t, i in vocabulary.items()}
        self._tokens = {t: i for t, i in vocabulary.items() if t not in special}
        self._prefixes = {t[:n] for t in self._tokens for n in range(len(t) + 1)}
        self._halves = {a + b: (rank, (a, b)) for (a, b), rank in reversed(self._ranks.items())}
        self._edges: dict[tuple[int, int], list[tuple[str, int]]] = {}
        self._compatible: dict[int, bool] = {}
        self._states: dict[str, int] = {"": 0}
        self._names = [""]
        self._steps: dict[int, int] = {}
        self._matches: dict[int, tuple[tuple[int, int], ...]] = {}
        self._known: dict[str, tuple[int, ...]] = {}
        self._older: dict[str, tuple[int, ...]] = {}

    def _merged(self, letters: str) -> list[str]:
        """Plain merging of a short string, the lowest rank first."""
        parts = list(letters)
        while len(parts) > 1:
            rank, at = min(
                (self._ranks.get(pair, len(self._ranks)), i)
                for i, pair in enumerate(zip(parts, parts[1:], strict=False))
            )
            if rank == len(self._ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _step(self, step: int) -> int:
        """The state of the suffix automaton after a state and a byte: the longest end of what was read
        that begins a token."""
        seen = self._names[step >> 8] + self._to_letters[step & 0xFF]
        name = next(seen[i:] for i in range(len(seen) + 1) if seen[i:] in self._prefixes)
        state = self._steps[step] = self._states.setdefault(name, len(self._names))
        if state == len(self._names):
            self._names.append(name)
        return state

    def _ending(self, state: int) -> tuple[tuple[int, int], ...]:
        """Length and id of the tokens that end in a state, the longest first."""
        name = self._names[state]
        ends = (name[i:] for i in range(len(name)))
        found = tuple((len(t), self._tokens[t]) for t in ends if t in self._tokens and self._merged(t) == [t])
        self._matches[state] = found
        return found

    def _fits(self, pair: int) -> bool:
        """Whether the two tokens stay as they are when their joined bytes are encoded.

        Merges happen in the order of their ranks. The tokens fall apart if an end of the left one
        merges with a beginning of the right one before either is merged within its own token. Undoing
        the later merge of the two again and again passes through all parts that ever met.
        """
        if len(self._compatible) >= 2 * CACHE_SIZE:
            self._compatible.clear()
        rank, never = self._ranks.get, len(self._ranks)
        left, right = self._edge(pair >> 32, 1), self._edge(pair & 0xFFFFFFFF, 0)
        i = j = 0
        fits = True
        while fits:
            (end, own), (start, other) = left[i], right[j]
            merged = rank((end, start), never)
            fits = merged >= own or merged > other
            undone = left[i + 1][1] if i + 1 < len(left) else -1, right[j + 1][1] if j + 1 < len(right) else -1
            if undone == (-1, -1):
                break
            if undone[0] > undone[1]:
                i += 1
            else:
                j += 1
        self._compatible[pair] = fits
        return fits

    def _edge(self, token: int, side: int) -> list[tuple[str, int]]:
        """The parts that form the token's left (0) or right (1) edge, each with the rank of the merge
        that takes it up."""
        known = self._edges.get((token, side))
        if known is None:
            part, rank = self._letters_of[token], len(self._ranks)
            known = [(part, rank)]
            while part in self._halves:
                rank, halves = self._halves[part]
                part = halves[side]
                known.append((part, rank))
            self._edges[token, side] = known
        return known

    def _unknown(self, texts: set[str]) -> list[str]:
        """The texts without remembered ids. Those remembered from before the last fresh start are taken
        over, so frequent words are encoded once and rare ones are forgotten."""
        known, older, unknown = self._known, self._older, []
        for text in texts:
            if text not in known:
                if ids := older.get(text):
                    known[text] = ids
                else:
                    unknown.append(text)
        return unknown

    def _encode_words(self, texts: list[str]) -> None:
        """Encode pre-tokens in alphabetical order, so that each goes on from the prefix that it shares
        with the one before. Last tokens are worked out, and stored, for those prefixes only on which a
        whole pre-token depends."""
        known, steps, matches, compatible = self._known, self._steps.get, self._matches.get, self._compatible.get
        read, states, starts, tokens = b"", [0], [0], [-1]
        for text in sorted(texts):
            letters = text.encode()
            shared = 0
            for a, b in zip(letters, read, strict=False):
                if a != b:
                    break
                shared += 1
            read, size = letters, len(letters)
            del states[shared + 1 :], starts[shared + 1 :], tokens[shared + 1 :]
            state = states[shared]
            for byte in letters[shared:]:
                step = state << 8 | byte
                state = steps(step) or self._step(step)
                states.append(state)
            starts += [-1] * (size - shared)
            tokens += starts[shared + 1 :]
            waiting, end = [], size
            while True:
                if starts[end] < 0:
                    state = states[end]
                    for length, token in matches(state) or self._ending(state):
                        start = end - length
                        if start:
                            if starts[start] < 0:
                                waiting.append(end)
                                end = start
                                break
                            pair = tokens[start] << 32 | token
                            fit = compatible(pair)
                            if not (self._fits(pair) if fit is None else fit):
                                continue
                        starts[end], tokens[end] = start, token
                        break
                    if starts[end] < 0:
                        continue
                if not waiting:
                    break
                end = waiting.pop()
            ids, at = [], size
            while at:
                ids.append(tokens[at])
                at = starts[at]
            known[text] = tuple(reversed(ids))

    def _learn(self, texts: list[str]) -> None:
        """Encode the words that are new in some texts."""
        if len(self._known) > CACHE_SIZE:
            self._older, self._known = self._known, {}
        known = self._known
        parts = {}
        for word in self._unknown(set(texts)):
            letters = word.removeprefix(" ")
            parts[word] = [word] if letters.isalpha() and max(letters) < "\u0250" else PRE_TOKEN.findall(word)
        self._encode_words(self._unknown({p for own in parts.values() for p in own}))
        for word, own in parts.items():
            if len(own) > 1:
                known[word] = tuple(chain.from_iterable(map(known.__getitem__, own)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts; the strings of special tokens become those tokens."""
        pieces = [self._special_split.split(t) if self._special_split else [t] for t in texts]
        cut = [[part if part in self._special else words(part) for part in own if part] for own in pieces]
        self._learn([w for own in cut for part in own if isinstance(part, list) for w in part])
        known = self._known
        encoded = []
        for own in cut:
            ids: list[int] = []
            for part in own:
                if isinstance(part, str):
                    ids.append(self._special[part])
                else:
                    for word in part:
                        ids += known[word]
            encoded.append(ids)
        return encoded


#: A cut before one blank that stands between two visible characters never splits a pre-token.
WORD_CUT = re.compile(r"(?<=\S)(?= \S)")
#: A blank next to another blank or at an end of the text.
LOOSE_BLANK = re.compile(r" (?:\s|\Z|(?<=\s )|(?<=\A ))")


def words(text: str) -> list[str]:
    """The text cut at single blanks, each word with the blank before it."""
    if LOOSE_BLANK.search(text):
        return WORD_CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


@dataclass
class Vocabulary:
    """The text of a vocabulary's JSON file, with the encoder and decoder that are built from it when first used.

    A Python worker keeps them from task to task for as long as it keeps the broadcast vocabulary. The
    first task that does other work frees them, so they take no memory from later steps.
    """

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.definition)

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(self.definition)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file (a few MB, whatever the corpus) for all executors."""
    bound_batches(spark)
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(Vocabulary(f.read()))


def in_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of all batches, ``ROWS_AT_ONCE`` at a time; Arrow memory is given back after each part."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)
            pa.default_memory_pool().release_unused()


def encoded(own: Encoder, texts: pa.Array) -> pa.ListArray:
    """Ids of each text; a null has none."""
    ids, ends = array("i"), array("i", [0])
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        for found in own.encode([t.as_py() or "" for t in texts[at : at + TEXTS_AT_ONCE]]):
            ids.extend(found)
            ends.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def decoded(own: Decoder, lists: pa.ListArray) -> pa.Array:
    """Text of each list of ids; that of a null is empty."""
    flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    sizes = np.where(lists.is_valid().to_numpy(zero_copy_only=False), np.diff(ends), 0)
    return pa.array((own.decode(flat[at : at + n].tolist()) for at, n in zip(ends, sizes, strict=False)), pa.string())


def token_ids(text: Column, vocabulary: Broadcast) -> Column:
    """Ids of each text as ``array<int>``."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_parts(batches):
            yield encoded(vocabulary.value.encoder, texts)

    return encode(text)


def decoded_text(ids: Column, vocabulary: Broadcast) -> Column:
    """Text of each list of ids."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in in_parts(batches):
            yield decoded(vocabulary.value.decoder, lists)

    return decode(ids)


def round_trip(text: Column, vocabulary: Broadcast) -> Column:
    """``ids`` of each text and the text (``decoded``) that they give again.

    One Python worker does both. ``decoded_text`` of ``token_ids`` takes two for each task, which pass
    all ids between them.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = vocabulary.value
        for texts in in_parts(batches):
            ids = encoded(own.encoder, texts)
            yield pa.StructArray.from_arrays([ids, decoded(own.decoder, ids)], ["ids", "decoded"])
            del texts, ids

    return code(text)
