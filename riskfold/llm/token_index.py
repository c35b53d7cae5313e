"""Token ids in binary files that answer look-ups without being unpacked: a wavelet matrix per shard.

A shard file holds the documents of one range of ids, in ascending order, as Zstandard frames:

* a JSON header with the shard's place among all shards and its number of tokens, bit planes and
  documents,
* the document ids and the offset of each document's first token (64-bit little-endian; a null
  id is stored as the smallest integer),
* one bit plane per binary digit of the largest token id, highest digit first. Plane k holds that
  digit of every token, the tokens being stably sorted by their previous digits, last one first.
  32-bit counts of the ones before every block of 512 bits come with it.

:class:`WaveletMatrix` reads single tokens, counts a token in a prefix and finds its n-th place,
each in one step per plane.
"""

from __future__ import annotations

import io
import json
import os
import re
import zlib
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskfold.llm.tables import PerWorker, read_files, table, write_frames, written

BLOCK = 512
END = 2
SHARD_BYTES = 24 << 20
CACHED_CHARACTERS = 16_000_000
NO_ID = np.iinfo(np.int64).min
SLICE_ROWS = 2000
# Characters whose lower case and letter class no Unicode version or composition changes.
LATIN = re.compile("[\x21-\x7e\xc0-\xff]+")


class WaveletMatrix:
    def __init__(self, size: int, planes: list[np.ndarray], counts: list[np.ndarray]) -> None:
        """``planes``: packed bits (lowest first) of each plane; ``counts``: ones before each block."""
        self.size, self.planes, self.counts = size, planes, counts
        self.zeros = [size - int(c[-1]) for c in counts]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, counts = [], []
        digits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        for digit in reversed(range(digits)):
            ones = (ids >> ids.dtype.type(digit)) & ids.dtype.type(1) == 1
            plane = np.zeros(-(-len(ids) // BLOCK) * BLOCK // 8, np.uint8)
            plane[: -(-len(ids) // 8)] = np.packbits(ones, bitorder="little")
            planes.append(plane)
            in_words = np.bitwise_count(plane.view(np.uint64)).reshape(-1, BLOCK // 64)
            counts.append(np.r_[0, np.cumsum(in_words.sum(axis=1, dtype=np.int64))].astype(np.uint32))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(int(len(ids)), planes, counts)

    def _bit(self, plane: int, i: int) -> int:
        return int(self.planes[plane][i >> 3]) >> (i & 7) & 1

    def _ones(self, plane: int, i: int) -> int:
        """Ones before position i."""
        block = i // BLOCK
        packed = self.planes[plane][block * BLOCK // 8 : (i >> 3) + 1]
        bits = np.unpackbits(packed, bitorder="little")[: i - block * BLOCK]
        return int(self.counts[plane][block]) + int(bits.sum())

    def access(self, i: int) -> int:
        token = 0
        for plane, zeros in enumerate(self.zeros):
            bit, ones = self._bit(plane, i), self._ones(plane, i)
            i = zeros + ones if bit else i - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        """Where the token's first ``stop`` positions end up after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        start = 0
        for plane, zeros in enumerate(self.zeros):
            low, high = self._ones(plane, start), self._ones(plane, stop)
            one = token >> (len(self.planes) - 1 - plane) & 1
            start, stop = (zeros + low, zeros + high) if one else (start - low, stop - high)
        return start, stop

    def rank(self, token: int, stop: int) -> int:
        """How often the token stands before position ``stop``."""
        start, end = self._range(token, stop)
        return end - start

    def select(self, token: int, n: int) -> int:
        """Position of the token's n-th occurrence, counted from 0."""
        start, end = self._range(token, self.size)
        if not 0 <= n < end - start:
            raise IndexError(n)
        i = start + n
        for plane in reversed(range(len(self.planes))):
            zeros = self.zeros[plane]
            one = i >= zeros
            i = self._place(plane, i - zeros if one else i, one)
        return i

    def _place(self, plane: int, n: int, one: bool) -> int:
        """Position of the n-th one (or zero) of a plane."""
        counts = self.counts[plane].astype(np.int64)
        before = counts if one else np.arange(len(counts)) * BLOCK - counts
        block = int(np.searchsorted(before, n, "right")) - 1
        bits = np.unpackbits(self.planes[plane][block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == one)[n - before[block]])

    def tokens(self) -> np.ndarray:
        """All ids in order, by undoing the sorts from the last plane to the first."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, plane in enumerate(reversed(range(len(self.planes)))):
            ones = np.unpackbits(self.planes[plane], bitorder="little")[: self.size].view(bool)
            zeros = self.zeros[plane]
            back = np.empty_like(ids)
            back[~ones] = ids[:zeros]
            back[ones] = ids[zeros:] | ids.dtype.type(1 << digit)
            ids = back
        return ids


def shard_frames(number: int, doc_ids: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> list[bytes]:
    matrix = WaveletMatrix.of(ids)
    pack = zstandard.ZstdCompressor(level=1).compress
    head = {"shard": number, "tokens": matrix.size, "planes": len(matrix.planes), "documents": len(doc_ids)}
    parts = [json.dumps(head).encode(), doc_ids.astype("<i8").tobytes(), starts.astype("<i8").tobytes()]
    for plane, counts in zip(matrix.planes, matrix.counts):
        parts += [plane.tobytes(), counts.astype("<u4").tobytes()]
    return [pack(part) for part in parts]


def open_shard(content: bytes) -> tuple[int, np.ndarray, np.ndarray, WaveletMatrix]:
    """Number, document ids, offsets of their first tokens and the matrix of a shard file."""
    stream = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True)
    plain = io.BufferedReader(stream).read()
    head, at = json.JSONDecoder().raw_decode(plain[:200].decode("latin-1"))

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(plain, kind, n, at)
        at += part.nbytes
        return part

    doc_ids, starts = take("<i8", head["documents"]), take("<i8", head["documents"])
    blocks = -(-head["tokens"] // BLOCK)
    planes, counts = [], []
    for _ in range(head["planes"]):
        planes.append(take("u1", blocks * BLOCK // 8))
        counts.append(take("<u4", blocks + 1))
    return head["shard"], doc_ids, starts, WaveletMatrix(head["tokens"], planes, counts)


class CachedTokenizer:
    """Ids of whole texts, each distinct stretch between blanks being encoded only once.

    That is done for tokenizers that lower-case and then split by a pattern without white space, so
    that no token spans a blank. New stretches of Latin characters are lower-cased and split here:
    the library then encodes each word once, whatever its case and punctuation, and need neither
    normalise nor split it. Other stretches go to the library as they are. For any other tokenizer,
    the stretches are whole texts.

    With ``counts``, only the number of ids is kept, for :meth:`lengths` in place of :meth:`encode`.
    """

    def __init__(self, definition: str, counts: bool = False, cached_characters: int = CACHED_CHARACTERS) -> None:
        self.cached_characters = cached_characters
        self.counts = counts
        self.kept = len if counts else lambda encoded: array("I", encoded.ids).tobytes()
        # Spark runs a worker on each core; threads of the library would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True
        parts = json.loads(definition)
        normalizers = [n["type"] for n in (parts.get("normalizer") or {}).get("normalizers", [])]
        split, *steps = (parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.pattern = None
        if normalizers == ["NFC", "Replace", "Lowercase"] and (split.get("type"), split.get("behavior"), split.get("invert")) == ("Split", "Removed", True):
            pattern = regex.compile(split["pattern"]["Regex"])
            if not pattern.search(" \t\n\v\f\r"):
                # Finds a line break, which no word has, besides the words.
                self.pattern = regex.compile(f"{pattern.pattern}|\n")
                self.plain = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}))
                self.plain.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.stretches: dict[str, bytes | int] = {}
        self.pieces: dict[str, bytes | int] = {}
        self.characters = 0

    def _encode_into(self, known: dict[str, bytes | int], library: Tokenizer, new: list[str]) -> None:
        encoded = library.encode_batch_fast(new, add_special_tokens=False)
        known.update(zip(new, map(self.kept, encoded)))
        self.characters += sum(map(len, new))

    def _learn(self, new: list[str]) -> None:
        latin = [s for s in new if LATIN.fullmatch(s)] if self.pattern else []
        if latin:
            # One list of all words, with a line break after each stretch.
            words = self.pattern.findall("\n".join([*latin, ""]).lower())
            self._encode_into(self.pieces, self.plain, list(set(words).difference(self.pieces, "\n")))
            ends = np.flatnonzero(np.fromiter(map("\n".__eq__, words), bool, len(words)))
            self.pieces["\n"] = 0 if self.counts else b""
            found = list(map(self.pieces.__getitem__, words))
            upto = np.r_[0, np.cumsum(np.fromiter(found if self.counts else map(len, found), np.int64, len(found)))][np.r_[0, ends]]
            if self.counts:
                self.stretches.update(zip(latin, np.diff(upto).tolist()))
            else:
                self.stretches.update(zip(latin, map(b"".join(found).__getitem__, map(slice, upto[:-1].tolist(), upto[1:].tolist()))))
            self.characters += sum(map(len, latin))
        self._encode_into(self.stretches, self.whole, [s for s in new if s not in self.stretches])

    def _look_up(self, texts: pa.Array) -> tuple[list[bytes | int], np.ndarray, np.ndarray]:
        """What is kept of each distinct stretch, the stretches in order as places in that list, and where each text begins."""
        if self.characters > self.cached_characters:
            self._forget()
        stretches, begins = texts.cast(pa.large_string()), np.arange(len(texts) + 1)
        if self.pattern:
            cut = pc.ascii_split_whitespace(stretches)
            stretches, begins = cut.flatten(), cut.offsets.to_numpy() - cut.offsets[0].as_py()
        coded = stretches.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        kept = list(map(self.stretches.get, distinct))
        new = [i for i, known in enumerate(kept) if known is None]
        self._learn([distinct[i] for i in new])
        for i in new:
            kept[i] = self.stretches[distinct[i]]
        return kept, coded.indices.to_numpy(zero_copy_only=False), begins

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text followed by the id ``end``, and their number per text."""
        kept, places, begins = self._look_up(texts)
        places = np.insert(places, begins[1:], len(kept))
        kept.append(np.uint32(end).tobytes())
        known = np.frombuffer(b"".join(kept), np.uint32)
        sizes = np.fromiter(map(len, kept), np.int64, len(kept)) // known.itemsize
        counts = sizes[places]
        upto = np.r_[0, np.cumsum(counts)]
        # Where each id stands in ``known``: the first place of its stretch, and the steps since the stretch began.
        at = np.repeat((np.cumsum(sizes) - sizes)[places] - upto[:-1], counts)
        at += np.arange(len(at))
        return known[at], np.diff(upto[begins + np.arange(len(begins))])

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        kept, places, begins = self._look_up(texts)
        upto = np.r_[0, np.cumsum(np.array(kept, np.int64)[places])]
        return np.diff(upto[begins])


def write_token_shards(documents: DataFrame, tokenizer_path: str, end: int = END, shard_bytes: int = SHARD_BYTES) -> str:
    """Encode the texts of ``documents`` (doc_id, text), each followed by the id ``end``; returns the folder.

    Documents are dealt to shards by ranges of doc_id; a null id comes first. Rows that repeat an id
    are ordered by a hash of their text and may be spread over several shards. A null or empty text is
    its end id alone. Each shard stores the number of its range.
    """
    with open(tokenizer_path) as lines:
        tokenizer = PerWorker(documents.sparkSession, lines.read(), CachedTokenizer)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("place", F.xxhash64("text"))
    ranges = rows.repartitionByRange(max(1, -(-size // shard_bytes)), "doc_id", "place").sortWithinPartitions("doc_id", "place", "text")

    def run(batches):
        doc_ids, sizes, ids = [], [], []
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                encoded, counts = tokenizer.get().encode(part["text"], end)
                doc_ids.append(part["doc_id"].fill_null(NO_ID).to_numpy())
                sizes.append(counts)
                ids.append(encoded.astype(np.uint16) if encoded.max(initial=0) < 1 << 16 else encoded)
        if doc_ids:
            starts = np.r_[0, np.cumsum(np.concatenate(sizes))[:-1]]
            frames = shard_frames(TaskContext.get().partitionId(), np.concatenate(doc_ids), starts, np.concatenate(ids))
            yield pa.RecordBatch.from_pydict({"value": pa.array(frames, pa.binary())})

    return write_frames(ranges.mapInArrow(run, "value binary"), "token-shards")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32."""

    def run(batches):
        for batch in batches:
            for content in batch["content"]:
                if not len(content):
                    continue
                number, doc_ids, starts, matrix = open_shard(content)
                ids = matrix.tokens().astype("<u4")
                stops = np.r_[starts[1:], matrix.size]
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, stops)]
                yield pd.DataFrame({"shard": number, "doc_id": pd.array(np.where(doc_ids == NO_ID, 0, doc_ids), "Int64").copy(), "known": doc_ids != NO_ID, "own_start": starts, "n_tokens": stops - starts, "ids_crc32": crc})

    documents = read_files(spark, path).mapInPandas(run, "shard long, doc_id long, known boolean, own_start long, n_tokens long, ids_crc32 long")
    return documents.withColumn("doc_id", F.when(F.col("known"), F.col("doc_id"))).drop("known")


def with_global_starts(documents: DataFrame) -> DataFrame:
    """Add the tokens of all earlier shards to each document's start. One row per shard is ordered."""
    shards = documents.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = shards.select("shard", F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return documents.join(before, "shard").select("doc_id", (F.col("own_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_shards_job(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents' token ids as shard files and describe each document from the files."""
    path = write_token_shards(table(spark, root, "documents"), tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return with_global_starts(written(read_token_shards(spark, path), "token-documents"))
