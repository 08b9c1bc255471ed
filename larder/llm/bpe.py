"""Byte-pair encoding and decoding of whole texts with a tokenizer file's own merges.

Words are encoded many at a time. Each short word is a row of part ids next to a row of the
ranks of its adjacent pairs; every step finds the smallest rank in each row, deletes the
boundary it stands for, and looks up the two ranks beside it again. Words seen before come
from a bounded cache. Long words keep their ranks in a heap instead, so that one huge word
does not cost the square of its length.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from larder.llm.tables import free_name

SHORT = 64  # bytes of a word that still counts as short
CACHED_WORDS = 400_000
NO_MERGE = np.int32(np.iinfo(np.int32).max)


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class WordBpe:
    """A tokenizer file that lower-cases, drops white space and marks word ends.

    Other kinds of tokenizer files raise a ValueError instead of encoding differently.
    """

    def __init__(self, tokenizer_json: str):
        self.spec = tokenizer_json
        spec = json.loads(tokenizer_json)
        model, steps = spec["model"], (spec["normalizer"] or {}).get("normalizers", [])
        splitter = spec["pre_tokenizer"]["pretokenizers"][0] if "pretokenizers" in spec["pre_tokenizer"] else {}
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or splitter.get("behavior") != "Removed":
            raise ValueError("the tokenizer must normalise with NFC, white space and lower case, and keep words only")
        if spec["decoder"] or model["type"] != "BPE" or not model["end_of_word_suffix"]:
            raise ValueError("the tokenizer must be a BPE model with an end-of-word suffix and no decoder")
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.words = regex.compile(splitter["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token

        end = model["end_of_word_suffix"]
        self.inner = np.array([vocab[c] for c in byte_characters()], np.int32)
        self.last = np.array([vocab[c + end] for c in byte_characters()], np.int32)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)  # by rank
        self.known: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of part ids; NO_MERGE where there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_MERGE)

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word; a word must not be empty."""
        raw = [word.encode() for word in words]
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(raw[i]))
        while order and len(raw[order[-1]]) > SHORT:
            i = order.pop()
            out[i] = self._encode_long(raw[i])
        for at in range(0, len(order), 4096):  # words of similar length share a table
            rows = order[at : at + 4096]
            for i, ids in zip(rows, self._encode_short([raw[i] for i in rows])):
                out[i] = ids
        return out

    def _encode_short(self, raw: list[bytes]) -> list[np.ndarray]:
        sizes = np.array([len(word) for word in raw])
        n, wide = len(raw), int(sizes.max())
        parts = np.zeros((n, wide + 1), np.int32)
        place = np.arange(wide + 1)
        filled = place < sizes[:, None]
        parts[filled] = self.inner[np.frombuffer(b"".join(raw), np.uint8)]
        ends = np.array([word[-1] for word in raw])
        parts[np.arange(n), sizes - 1] = self.last[ends]
        ranks = np.full((n, wide + 1), NO_MERGE)  # ranks[:, i] is that of parts i and i + 1
        both = filled[:, 1:]
        ranks[:, :-1][both] = self.rank(parts[:, :-1][both], parts[:, 1:][both])
        live = np.arange(n)
        while len(live):
            at = ranks[live].argmin(axis=1)
            best = ranks[live, at]
            live, at, best = live[best < NO_MERGE], at[best < NO_MERGE], best[best < NO_MERGE]
            if not len(live):
                break
            # Delete the boundary: everything behind the merged pair moves up by one place.
            source = np.minimum(place + (place > at[:, None]), wide)
            parts[live] = np.take_along_axis(parts[live], source, axis=1)
            ranks[live] = np.take_along_axis(ranks[live], np.minimum(place + (place >= at[:, None]), wide), axis=1)
            parts[live, at] = self.merged[best]
            sizes[live] -= 1
            left, right = at > 0, at + 1 < sizes[live]
            ranks[live, at] = NO_MERGE
            ranks[live[right], at[right]] = self.rank(parts[live[right], at[right]], parts[live[right], at[right] + 1])
            ranks[live[left], at[left] - 1] = self.rank(parts[live[left], at[left] - 1], parts[live[left], at[left]])
        return [parts[i, :size] for i, size in enumerate(sizes.tolist())]

    def _encode_long(self, raw: bytes) -> np.ndarray:
        parts = [*self.inner[np.frombuffer(raw[:-1], np.uint8)].tolist(), int(self.last[raw[-1]])]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        first = self.rank(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(rank, i, parts[i], parts[i + 1]) for i, rank in enumerate(first) if rank < NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i] if parts[i] == a else len(parts)
            if j >= len(parts) or parts[j] != b:
                continue  # one of the two parts has changed since
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts):
                    found = int(self.rank(np.array([parts[left]]), np.array([parts[right]]))[0])
                    if found < NO_MERGE:
                        heapq.heappush(heap, (found, left, parts[left], parts[right]))
        return np.array([p for p in parts if p >= 0], np.int32)

    def split(self, text: str) -> list[str]:
        """The words of a text, with special tokens that it spells out among them."""
        pieces = self.specials.split(text) if any(s in text for s in self.special) else [text]
        found: list[str] = []
        for i, piece in enumerate(pieces):
            if i % 2:
                found.append(piece)
            elif not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in set(piece)):
                found += self._split_by_library(piece)
            else:
                # Lower case is taken character by character, so a final sigma gets no form of its own.
                found += self.words.findall(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower())
        return found

    @functools.cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.spec)

    def _split_by_library(self, piece: str) -> list[str]:
        """The words of a text with characters that are newer than Python's Unicode data.

        Which of them are letters, and what their lower case is, only the tokenizer library can tell. It is
        several times slower, so other texts do without it.
        """
        plain = self.library.normalizer.normalize_str(piece)
        return [plain[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        split = [self.split(text) for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = set().union(*split)
        words = [word for word in new if word not in self.special]
        for word, ids in zip(words, self.encode_words(words)):
            self.known[word] = ids.tobytes()
        for word in new.intersection(self.special):
            self.known[word] = np.int32(self.special[word]).tobytes()
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings, separated by spaces, as the tokenizer file has no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every document's ``text`` and decode it again.

    Returns all columns of ``docs`` except ``text``, with ``ids`` (array of int) and ``decoded``
    added; where ``docs`` has a column of that name, the new one ends in an underscore. A NULL or empty text has no ids and decodes to an empty string.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordBpe(shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = list(coder.encode([text or "" for text in part["text"].to_pylist()]))
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                rest = part.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, lists, pa.array(map(coder.decode, ids), pa.large_string()).cast(pa.string())],
                    names=[*rest.schema.names, *added],
                )

    added = [free_name(docs, name) for name in ("ids", "decoded")]
    schema = docs.drop("text").schema.add(added[0], T.ArrayType(T.IntegerType())).add(added[1], T.StringType())
    return docs.mapInArrow(run, schema)


def encoding_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the decoded text."""
    done = encode_documents(docs.select("doc_id", "text"), tokenizer_json)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
