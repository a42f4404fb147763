"""Byte-level BPE as a streaming transducer: text goes in piece by piece, token ids come out as
soon as no later text can change them, and ids turn back into text the same way."""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections.abc import Callable
from hashlib import sha256
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from trafficlens.llm.frames import append_columns

#: White space in the sense of the tokenizer's split pattern.
SPACE = "\t\n\v\f\r \x85\xa0  -     　"
#: A stretch that no text around it can change: white space only ever joins what follows it.
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LAST_CUT = re.compile(f"(?s).*[^{SPACE}](?=[{SPACE}])")
#: The split pattern of byte-level BPE, and the classes whose runs it keeps together.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CLASSES = [regex.compile(x) for x in (r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+", r"\s+")]

#: Characters after which an unfinished unit is encoded before its end is known.
WINDOW = 1 << 14
#: Units remembered with their tokens, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 400_000, 64


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the others for code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols beyond a token's end after which no further text can change the token.

    Later text moves a token border to the left only through a chain of merges: a merge (u, v)
    that takes u away from where it ended alone, then a later merge (u2, v2) whose v2 begins
    with u, and so on. Each step moves the border by the length of its left part. The longest
    chain over the merge list, in merge order, bounds how far the change can reach.
    """
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        moved = len(left) + max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), moved)
        longest = max(longest, moved + len(right))
    return longest


class Vocabulary:
    """What the transducers need of a tokenizer file, given as its JSON text."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        model = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize = self.tokenizer.model.tokenize
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.alphabet = byte_alphabet()
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["model"]["merges"]]
        self.lookahead = sufficient_lookahead(merges)
        byte_of = {c: b for b, c in enumerate(self.alphabet)}
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in model["model"]["vocab"].items()
                  if t not in self.special} | {i: t.encode() for t, i in self.special.items()}
        self.token_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]

    def symbols(self, text: str) -> str:
        """The bytes of a text as characters of the byte alphabet."""
        if text.isascii() and text.isprintable():  # only the space has another character
            return text.replace(" ", self.alphabet[32])
        return text.encode().decode("latin-1").translate(self.alphabet)


class UnitMemory(dict):
    """Token ids of units. A missing unit is encoded when it is asked for; once the memory is full,
    only units that are asked for again stay in it."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, unit: str) -> bytes:
        ids = self.older.get(unit) or self.encode(unit)
        if len(unit) <= REMEMBERED_CHARS:
            self[unit] = ids
        return ids

    def make_room(self) -> None:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()


class StreamingEncoder:
    """Feed text with ``push`` and end it with ``finish``; both return the ids that are settled,
    as little-endian 32-bit integers. Equal to encoding the whole text at once. What it holds is
    bounded by the piece pushed, the window and the memory of units."""

    def __init__(self, vocabulary: Vocabulary, window: int = WINDOW):
        self.vocabulary = vocabulary
        self.window = max(window, 4 * vocabulary.lookahead)
        self.known = UnitMemory(self._unit)
        self.tail = ""
        self.run = None  # the class of an unfinished run whose first tokens are out already
        self.symbols = ""  # the rest of that run, as byte symbols

    def push(self, piece: str) -> bytes:
        self.tail += piece
        out = b""
        if self.run is None and (cut := LAST_CUT.match(self.tail)):
            out, self.tail = self._units(self.tail[:cut.end()]), self.tail[cut.end():]
        if len(self.tail) > self.window or self.run is not None:
            out += self._long(final=False)
        return out

    def finish(self) -> bytes:
        out = self._long(final=True) if self.run is not None else self._units(self.tail)
        self.tail = ""
        return out

    def _units(self, text: str) -> bytes:
        """Encode text that ends where a unit ends, each different unit once."""
        self.known.make_room()
        return b"".join(map(self.known.__getitem__, UNIT.findall(text)))

    def _unit(self, unit: str) -> bytes:
        """Encode one unit with the tokenizers library: its merges alone where the unit is free
        of special tokens, which costs less than its whole chain of steps."""
        vocabulary = self.vocabulary
        for special in vocabulary.special:
            if special in unit:
                return np.array(vocabulary.tokenizer.encode(unit, add_special_tokens=False).ids, "<i4").tobytes()
        # Most units are a word, maybe after a space and before punctuation: no pattern is needed to split them.
        word = unit.rstrip(punctuation)
        if word[word[:1] == " ":].isalpha():
            parts = [word, unit[len(word):]] if len(word) < len(unit) else [unit]
        else:
            parts = PRETOKEN.findall(unit)
        if len(parts) == 1:
            return self._merged(unit)
        known, older = self.known, self.known.older
        return b"".join([known.get(part) or older.get(part) or self._merged(part, True) for part in parts])

    def _merged(self, pretoken: str, remember: bool = False) -> bytes:
        """Encode what the split pattern keeps together. Parts of units are to be remembered here."""
        ids = [t.id for t in self.vocabulary.tokenize(self.vocabulary.symbols(pretoken))]
        ids = struct.pack(f"<{len(ids)}i", *ids)
        if remember and len(pretoken) <= REMEMBERED_CHARS:
            self.known[pretoken] = ids
        return ids

    def _long(self, final: bool) -> bytes:
        """Encode the tail as far as it is settled, though its last unit has not ended."""
        out, text = [], self.tail
        while text:
            special, at = min(((s, text.find(s)) for s in self.vocabulary.special if s in text),
                              key=lambda x: x[1], default=(None, -1))
            if special is None:
                held = 0 if final else max(map(len, self.vocabulary.special), default=1) - 1
                cut = max(0, len(text) - held)
                stretch, rest = text[:cut], text[cut:]
                out.append(self._stretch(stretch, final))
                text = self.left + rest
                break
            out.append(self._stretch(text[:at], True))
            out.append(np.array([self.vocabulary.special[special]], "<i4").tobytes())
            text = text[at + len(special):]
        if final and self.run is not None:
            out.append(self._symbols(True))
        self.tail = text
        return b"".join(out)

    def _stretch(self, text: str, ends: bool) -> bytes:
        """Encode text without special tokens. What is not settled stays in ``left``."""
        out, at = [], 0
        while True:
            if self.run is not None:
                found = self.run.match(text, at)
                stop = found.end() if found else at
                over = ends or stop < len(text)
                if self.run is CLASSES[3] and stop > at and not (ends and stop == len(text)):
                    stop -= 1  # the last white space may belong to what follows
                self._take(text[at:stop])
                out.append(self._symbols(over))
                at = stop
                if not over:
                    break
            found = PRETOKEN.match(text, at)
            if found is None:
                break
            if ends or found.end() + 2 <= len(text):
                self._take(found[0])
                out.append(self._symbols(True))
                at = found.end()
            elif len(text) - at > self.window:
                last = text[found.end() - 1]
                self.run = next(c for c in CLASSES if c.match(last))
                self._take(text[at] if text[at] == " " and self.run is not CLASSES[3] else "")
                at += bool(self.symbols)
            else:
                break
        self.left = text[at:]
        return b"".join(out)

    def _take(self, text: str) -> None:
        self.symbols += self.vocabulary.symbols(text)

    def _symbols(self, over: bool) -> bytes:
        """Merge the symbols held and emit the tokens that lie a lookahead before their end."""
        ids = []
        step = self.window
        while self.symbols and (over or len(self.symbols) > 2 * self.vocabulary.lookahead):
            whole = len(self.symbols) <= step
            tokens = self.vocabulary.tokenizer.model.tokenize(self.symbols[:step])
            done = 0
            for t in tokens:
                if not (over and whole) and done + len(t.value) > min(step, len(self.symbols)) - self.vocabulary.lookahead:
                    break
                ids.append(t.id)
                done += len(t.value)
            self.symbols = self.symbols[done:]
            if whole:
                break
        if over:
            self.run = None
        return np.array(ids, "<i4").tobytes()


class StreamingDecoder:
    """Turns ids back into text piece by piece. The state is the start of a character whose
    bytes are not complete yet; bytes that form no character become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        lengths = np.array([len(t) for t in vocabulary.token_bytes])
        self.data = np.frombuffer(b"".join(vocabulary.token_bytes), np.uint8)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.text = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: bytes, final: bool = False) -> str:
        at = np.frombuffer(ids, "<i4")
        n = self.lengths[at]
        place = np.repeat(self.starts[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return self.text.decode(self.data[place].tobytes(), final)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file to the workers. It is a few megabytes and travels with the tasks, so
    that executors need no file of their own."""
    return spark.sparkContext.broadcast({"spec": Path(path).read_text(encoding="utf-8")})


def worker_encoder(shared: Broadcast) -> StreamingEncoder:
    """This worker's encoder. A worker keeps a broadcast value from task to task, and with it the
    encoder and the units that it remembers."""
    kept = shared.value
    if "encoder" not in kept:
        kept["encoder"] = StreamingEncoder(Vocabulary(kept["spec"]))
    encoder = kept["encoder"]
    encoder.tail, encoder.run, encoder.symbols = "", None, ""  # a failed task may have left some
    return encoder


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int | None = None, text: str = "text") -> DataFrame:
    """Append ``ids``: the token ids of the whole text, as little-endian 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library; ``end_id`` is
    added after each text. A null text counts as empty.
    """
    shared = share_vocabulary(docs.sparkSession, tokenizer)
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")

    def make():
        encoder = worker_encoder(shared)

        def compute(texts: pa.Array) -> list:
            return [[b"".join(encode_pieces(encoder, t.as_py() or "")) + end for t in texts]]

        return compute

    return append_columns(docs, "ids binary", make, text)


def encode_pieces(encoder: StreamingEncoder, text: str, piece: int = 1 << 18):
    for at in range(0, len(text), piece):
        yield encoder.push(text[at:at + piece])
    yield encoder.finish()


def round_trip(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Encode and decode every whole text and append ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas) and ``decoded_sha256`` (of the decoded text in UTF-8).

    Ids are decoded and hashed as they come, so a very long text takes no more memory for its
    tokens than a short one. A null text counts as empty; an empty text has no tokens.
    """
    shared = share_vocabulary(docs.sparkSession, tokenizer)

    def make():
        encoder = worker_encoder(shared)
        vocabulary = encoder.vocabulary
        decoder = StreamingDecoder(vocabulary)
        decimal = [f"{i}," for i in range(len(vocabulary.token_bytes))]

        def compute(texts: pa.Array) -> list:
            counts, ids_hash, text_hash = [], [], []
            for t in texts:
                n, comma, of_ids, of_text = 0, False, sha256(), sha256()
                for ids in encode_pieces(encoder, t.as_py() or ""):
                    of_text.update(decoder.push(ids).encode())
                    if ids:
                        listed = "".join(map(decimal.__getitem__, np.frombuffer(ids, "<i4").tolist()))
                        of_ids.update(("," * comma + listed[:-1]).encode())
                        n, comma = n + len(ids) // 4, True
                of_text.update(decoder.push(b"", final=True).encode())
                counts.append(n)
                ids_hash.append(of_ids.hexdigest())
                text_hash.append(of_text.hexdigest())
            return [counts, ids_hash, text_hash]

        return compute

    return append_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", make, text)
