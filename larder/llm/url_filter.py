"""URL filtering against a sorted digest array that tasks memory-map.

The rules are hashed with 64-bit xxhash and stored as one sorted array beside their full
strings. Spark ships the file to every executor; each task maps it into memory, so the
pages are shared between tasks and only those probed are read. Urls are probed in batches
by binary search, and every hit is confirmed against the stored string.
"""

from __future__ import annotations

import atexit
import functools
import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for urls on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


@functools.cache
def rule_folder() -> str:
    """Where the driver keeps rule files until it exits: executors that start late still fetch them."""
    folder = tempfile.TemporaryDirectory(prefix="url-rules-")
    atexit.register(folder.cleanup)
    return folder.name


def write_digests(rules: Iterable[Rule], folder: str) -> str:
    """Write the rules to one file in ``folder`` and return its path.

    Layout, all little-endian unsigned 64-bit until the strings: number of rules, of distinct
    host lengths and of distinct path lengths, those lengths, the sorted digests, the end of
    each rule's string, then the strings ``host \\0 path \\0 verdict`` in UTF-8, in digest order.
    """
    found: dict[tuple[str, str], str] = {}
    for rule in rules:
        if found.setdefault((rule.host, rule.path), rule.verdict) != rule.verdict:
            raise ValueError(f"two verdicts for {rule.host}{rule.path}")
    keyed = sorted((digest(host, path), f"{host}\0{path}\0{verdict}".encode()) for (host, path), verdict in found.items())
    hosts, paths = (sorted({len(key[i]) for key in found}) for i in (0, 1))
    ends = np.cumsum([len(text) for _, text in keyed], dtype="<u8")
    target = os.path.join(folder, f"url-rules-{uuid.uuid4().hex}.bin")
    with open(target, "wb") as out:
        out.write(np.array([len(keyed), len(hosts), len(paths), *hosts, *paths], "<u8").tobytes())
        out.write(np.array([key for key, _ in keyed], "<u8").tobytes())
        out.write(ends.tobytes())
        for _, text in keyed:
            out.write(text)
    return target


def digest(host: str, path: str) -> int:
    return xxhash.xxh64_intdigest(f"{host}\0{path}".encode())


class DigestArray:
    """The mapped rule file: vectorised membership with confirmation by full string."""

    def __init__(self, path: str):
        whole = np.memmap(path, "u1", "r")
        n, hosts, paths = whole[:24].view("<u8").tolist()
        start = 3 + hosts + paths
        head = whole[: 8 * (start + 2 * n)].view("<u8")
        self.host_lengths = head[3 : 3 + hosts].tolist()
        self.path_lengths = head[3 + hosts : start].tolist()
        self.digests = head[start : start + n]
        self.ends = head[start + n :]
        self.text = whole[head.nbytes :]

    def find(self, keys: list[tuple[str, str]]) -> list[str | None]:
        """The verdict stored for each (host, path), or None."""
        out: list[str | None] = [None] * len(keys)
        if not len(self.digests) or not keys:
            return out
        wanted = np.fromiter((digest(*key) for key in keys), "u8", len(keys))
        at = np.searchsorted(self.digests, wanted)
        hits = np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted)
        for i in hits.tolist():
            j = int(at[i])
            while j < len(self.digests) and self.digests[j] == wanted[i]:  # equal digests lie side by side
                host, path, verdict = self.stored(j)
                if (host, path) == keys[i]:
                    out[i] = verdict
                j += 1
        return out

    def stored(self, i: int) -> list[str]:
        start = int(self.ends[i - 1]) if i else 0
        return bytes(self.text[start : int(self.ends[i])]).decode().split("\0")


def candidates(host: str, path: str, host_lengths: list[int], path_lengths: list[int]) -> list[tuple[str, str]]:
    """Every rule key that could fit the url: host suffixes at label ends with path prefixes.

    Only lengths that some rule has are tried, so a host of very many labels costs no more than others.
    The longest key comes first, and of equally long ones that with the longer host.
    """
    starts = [len(host) - n for n in host_lengths if n <= len(host)]
    hosts = [host[at:] for at in starts if at == 0 or host[at - 1] == "."]
    keys = [(h, path[:n]) for h in hosts for n in path_lengths if n <= len(path)]
    return sorted(keys, key=lambda k: (-len(k[0]) - len(k[1]), -len(k[0])))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Iterable[Rule], otherwise: str = "allow") -> DataFrame:
    """Judge each page's ``url``: page_id, host, path, rule and verdict.

    ``host`` runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; ``path`` from there to ``?``, ``#`` or the end. Both are empty for a NULL
    url or one without ``://``. The longest fitting rule decides; ``rule`` is NULL and the
    verdict is ``otherwise`` where none fits. Repeated pages are judged row by row.
    """
    written = write_digests(rules, rule_folder())
    name = os.path.basename(written)
    spark.sparkContext.addFile(written)

    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = pages.select("page_id", rest.alias("rest")).select(
        "page_id",
        F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = DigestArray(SparkFiles.get(name))
        for batch in batches:
            urls = zip(batch["host"].to_pylist(), batch["path"].to_pylist())
            fitting = [candidates(host, path, known.host_lengths, known.path_lengths) for host, path in urls]
            keys = list(dict.fromkeys(key for found in fitting for key in found))
            said = {key: verdict for key, verdict in zip(keys, known.find(keys)) if verdict is not None}
            first = [next((key for key in found if key in said), None) for found in fitting]
            rule = [key and "".join(key) for key in first]
            verdict = [said.get(key, otherwise) for key in first]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    kind = dict(parts.dtypes)["page_id"]
    return parts.mapInArrow(probe, f"page_id {kind}, host string, path string, rule string, verdict string")
