"""Byte-level BPE encoding by replaying the merges over many words at once.

Texts are cut into words by the vocabulary's split pattern. The words a task has not met yet are
laid end to end; an inverted index leads from each mergeable pair to the places where it stands.
Merges are then applied in rank order to all words together, and each merge only touches the
index entries of its neighbours.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.tables import PerWorker, table

# The characters with the Unicode property White_Space.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
# The same cuts at white space only. Every match of SPLIT lies inside one of these stretches.
STRETCH = rf" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
CACHED_STRETCHES = 600_000
SLICE_CHARS = 2_000_000


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes -> id from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeReplay:
    """Encodes words with ``ranks``; equal to merging each word's lowest-ranked pair until none is left."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.single = [ranks[bytes([b])] for b in range(256)]
        #: Every pair of tokens that forms a token -> its rank.
        self.pairs = {(ranks[t[:i]], ranks[t[i:]]): rank for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.cut = regex.compile(SPLIT)
        self.stretch = re.compile(STRETCH)
        self.words: dict[str, tuple[int, ...]] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def replay(self, words: list[bytes]) -> list[tuple[int, ...]]:
        ids: list[int] = []
        begin = []
        for word in words:
            begin.append(len(ids))
            ids.extend(map(self.single.__getitem__, word))
            ids.append(-1)
        ids.append(-1)
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        places: dict[int, list[int]] = {}
        # Word ends (-1) and merged-away places (-2) are in no pair.
        merged = self.pairs.get
        for i, rank in enumerate(map(merged, zip(ids, ids[1:]))):
            if rank is not None:
                if rank in places:
                    places[rank].append(i)
                else:
                    places[rank] = [i]
        ranks = list(places)
        heapq.heapify(ranks)
        while ranks:
            rank = heapq.heappop(ranks)
            todo = sorted(places.pop(rank, ()))
            for n, i in enumerate(todo):
                j = after[i]
                if merged((ids[i], ids[j])) != rank:
                    continue
                ids[i], ids[j] = rank, -2
                after[i] = k = after[j]
                before[k] = i
                sooner = False
                h = before[i]
                for left, new in ((h, merged((ids[h], rank))), (i, merged((rank, ids[k])))):
                    if new is not None:
                        if new not in places:
                            places[new] = []
                            heapq.heappush(ranks, new)
                        places[new].append(left)
                        sooner |= new < rank
                if sooner and n + 1 < len(todo):
                    # A pair that ranks before this one has appeared; it goes first.
                    if rank not in places:
                        places[rank] = []
                        heapq.heappush(ranks, rank)
                    places[rank].extend(todo[n + 1 :])
                    break
        out = []
        for i in begin:
            word = []
            while ids[i] != -1:
                word.append(ids[i])
                i = after[i]
            out.append(tuple(word))
        return out

    def learn(self, stretches: set[str]) -> None:
        """Encode the stretches that are not known yet."""
        if len(self.known) > CACHED_STRETCHES:
            self.known.clear()
            self.words.clear()
        cuts = {s: self.cut.findall(s) for s in stretches if s not in self.known}
        fresh = {w for words in cuts.values() for w in words if w not in self.words}
        whole = {w: self.ranks.get(w.encode()) for w in fresh}
        self.words.update((w, (rank,)) for w, rank in whole.items() if rank is not None)
        rest = [w for w, rank in whole.items() if rank is None]
        self.words.update(zip(rest, self.replay([w.encode() for w in rest])))
        self.known.update((s, tuple(chain.from_iterable(map(self.words.__getitem__, words)))) for s, words in cuts.items())

    def encode_all(self, texts: list[str]) -> Iterable[list[int]]:
        """Ids of each text. Texts are taken in slices, so memory follows the slice."""
        at = 0
        while at < len(texts):
            stop, size = at, 0
            while stop < len(texts) and (stop == at or size + len(texts[stop]) <= SLICE_CHARS):
                size += len(texts[stop])
                stop += 1
            stretches = [self.stretch.findall(t) for t in texts[at:stop]]
            self.learn(set().union(*stretches))
            for s in stretches:
                yield list(chain.from_iterable(map(self.known.__getitem__, s)))
            at = stop

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


def _replay(spark: SparkSession, path: str) -> PerWorker:
    with open(path) as lines:
        return PerWorker(spark, lines.read(), lambda text: MergeReplay(read_ranks(text.splitlines())))


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``documents`` (doc_id, text) with ``ids``, the token ids of the whole text.

    A null or empty text has no ids. Rows are independent: null or repeated ids pass through.
    """
    shared = _replay(documents.sparkSession, ranks_path)

    def run(batches):
        replay = shared.get()
        for batch in batches:
            ids = replay.encode_all([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def encode_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per row: doc_id, n_tokens, SHA-256 of the decimal ids joined by commas, SHA-256 of the decoded bytes."""
    shared = _replay(documents.sparkSession, ranks_path)

    def run(batches):
        replay = shared.get()
        decimal = {rank: str(rank) for rank in replay.token}
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for ids in replay.encode_all([t or "" for t in batch.column(1).to_pylist()]):
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(replay.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_digests_job(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    path = ranks_path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return encode_digests(table(spark, root, "documents"), path)
