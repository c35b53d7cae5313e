"""BPE encoding with a token automaton compiled from the merges.

The automaton reads tokens. It starts with one state that every symbol leads back to, so it accepts
every way to write a word as symbols. Then each merge ``u v -> uv`` adds a gadget, in rank order: the
state behind ``u`` is copied without its arc ``v``, all arcs ``u`` lead to the copy, and wherever ``u``
can be read, an arc ``uv`` leads to the state behind ``v``. In the end exactly one path spells each
word, and its arcs are the word's tokens.

A state is named by the token that leads to it. Its table holds the arcs that gadgets cut off; what it
took over from the state behind ``v`` is found there. So the automaton needs room for the merges only.
Answers to "can b follow a" are kept in a table as they arise.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskfold.llm.tables import PerWorker, table

# Stands for the mark of a word's end, so that it is one character in every table.
STOP = "\n"
LAST = float("inf")
KEPT_ARCS = 4_000_000
KEPT_STRETCHES = 200_000
SLICE_BYTES = 12 << 20
# Characters whose lower case and letter class no Unicode version or composition changes.
LATIN = re.compile("[\x21-\x7e\xc0-\xff]+")


class TokenAutomaton:
    """``vocabulary``: token text -> id; ``merges``: pairs of token texts in rank order; ``suffix`` marks a word's end."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str = "") -> None:
        own = lambda token: token[: -len(suffix)] + STOP if suffix and token.endswith(suffix) else token
        self.label = {i: token for token, i in vocabulary.items()}
        self.end = STOP if suffix else ""
        #: Rank of the merge that made a token, and the two tokens it was made of.
        self.made: dict[int, float] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        #: Arcs that gadgets cut off the state behind a token: next token -> rank.
        self.cut: dict[int, dict[int, float]] = {i: {} for i in self.label}
        #: Tokens of merges whose parts never meet; no arc bears them.
        unused: set[int] = set()
        for rank, (u, v) in enumerate(merges):
            a, b, ab = vocabulary[u], vocabulary[v], vocabulary[u + v]
            if ab in self.made:
                raise ValueError(f"two merges make the token {u + v!r}")
            self.made[ab], self.parts[ab] = rank, (a, b)
            if a not in unused and b not in unused and self.can_follow(a, b):
                self.cut[a][b] = rank
            else:
                unused.add(ab)
        #: Every token's text -> id, and every other beginning of one -> -1.
        self.start = {own(token)[:n]: -1 for token in vocabulary for n in range(1, len(own(token)))}
        self.start.update((own(token), i) for token, i in vocabulary.items() if i not in unused)
        self.arcs: dict[tuple[int, int], bool] = {}

    def can_follow(self, a: int, b: int) -> bool:
        """Whether the state behind ``a`` has an arc ``b``: no gadget cut it, or the beginning of ``b`` it came from."""
        until = LAST
        while True:
            cut = self.cut[a]
            if cut:
                token, made = b, LAST
                while True:
                    rank = cut.get(token, LAST)
                    if rank < until and rank <= made and rank != LAST:
                        return False
                    if token not in self.parts:
                        break
                    made, token = self.made[token], self.parts[token][0]
            if a not in self.parts:
                return True
            until, a = self.made[a], self.parts[a][1]

    def encode(self, word: str) -> list[int]:
        """The tokens of the one path that spells ``word``."""
        if len(self.arcs) > KEPT_ARCS:
            self.arcs.clear()
        word += self.end
        size, arcs = len(word), self.arcs
        # Paths are tried longest token first. Only one token can end a path to a place, so a place
        # from which the end was not reached need not be tried again.
        failed = set()
        path, places = [], [0]
        tried = [self._starts(word, 0)]
        while places[-1] < size:
            while tried[-1]:
                b, j = tried[-1].pop()
                if j in failed:
                    continue
                follows = True
                if path:
                    a = path[-1]
                    follows = arcs.get((a, b))
                    if follows is None:
                        follows = arcs[a, b] = self.can_follow(a, b)
                if follows:
                    path.append(b)
                    places.append(j)
                    tried.append(self._starts(word, j))
                    break
            else:
                if not path:
                    raise ValueError(f"the vocabulary has no symbols for {word!r}")
                failed.add(places.pop())
                path.pop()
                tried.pop()
        return path

    def _starts(self, word: str, i: int) -> list[tuple[int, int]]:
        """Tokens that begin at a place of the word, with their ends, longest last."""
        found = []
        get = self.start.get
        for j in range(i + 1, len(word) + 1):
            token = get(word[i:j])
            if token is None:
                break
            if token >= 0:
                found.append((token, j))
        return found


class AutomatonTokenizer:
    """Whole texts through a tokenizer file's own rules for words, and each word through the automaton.

    The file's model must be a byte-level BPE, and its rules must cut words at white space. Strings of
    special tokens in a text are ordinary text. Every distinct stretch between blanks is encoded once.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parts = json.loads(definition)
        model = parts["model"]
        if model.get("type") != "BPE" or model.get("dropout") or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError("the tokenizer's model is not a plain BPE")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        whole = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = whole.normalizer, whole.pre_tokenizer
        if self.pre_tokenizer is None or any(" " in w or "Ġ" in w for w, _ in self.pre_tokenizer.pre_tokenize_str("a b")):
            raise ValueError("the tokenizer's words may hold white space")
        #: The printable character that stands for each byte.
        self.shown = {c: "".join(w for w, _ in self.pre_tokenizer.pre_tokenize_str(c)) for c in map(chr, range(0xC0, 0x100))}
        self.shown = str.maketrans(self.shown)
        # A tokenizer that only lower-cases and then cuts by one pattern is followed here for plain Latin stretches.
        normalizers = [n["type"] for n in (parts.get("normalizer") or {}).get("normalizers", [])]
        split = ((parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        known = normalizers == ["NFC", "Replace", "Lowercase"] and (split.get("type"), split.get("behavior"), split.get("invert")) == ("Split", "Removed", True)
        self.pattern = regex.compile(split["pattern"]["Regex"]) if known else None
        self.words: dict[str, tuple[int, str, str]] = {}
        self.stretches: dict[str, tuple[int, str, str]] = {}

    def _cut(self, stretch: str) -> list[str]:
        if self.pattern and LATIN.fullmatch(stretch):
            words = self.pattern.findall(stretch.lower())
            return words if stretch.isascii() else [w.translate(self.shown) for w in words]
        text = self.normalizer.normalize_str(stretch) if self.normalizer else stretch
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(text)]

    def _word(self, word: str) -> tuple[int, str, str]:
        found = self.words.get(word)
        if found is None:
            ids = self.automaton.encode(word)
            found = self.words[word] = (len(ids), " ".join(map(str, ids)), " ".join(map(self.automaton.label.__getitem__, ids)))
        return found

    def stretch(self, stretch: str) -> tuple[int, str, str]:
        """Number of tokens, their decimal ids and their labels, both joined by spaces."""
        found = self.stretches.get(stretch)
        if found is None:
            words = [self._word(w) for w in self._cut(stretch)]
            found = words[0] if len(words) == 1 else (sum(w[0] for w in words), " ".join(w[1] for w in words), " ".join(w[2] for w in words))
            self.stretches[stretch] = found
        return found

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, bytes, bytes]]:
        """Per text without nulls: number of tokens, decimal ids joined by spaces, labels joined by spaces."""
        if max(len(self.stretches), len(self.words)) > KEPT_STRETCHES:
            self.stretches.clear()
            self.words.clear()
        cut = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        offsets = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        coded = cut.flatten().dictionary_encode()
        distinct = [self.stretch(s) if s else (0, "", "") for s in coded.dictionary.to_pylist()]
        places = coded.indices.to_numpy(zero_copy_only=False)
        sizes = np.fromiter((d[0] for d in distinct), np.int64, len(distinct))[places]
        # Stretches without tokens, such as a no-break space, must not add a separator.
        full = sizes > 0
        before = np.r_[0, np.cumsum(full)][offsets]
        counts = np.diff(np.r_[0, np.cumsum(sizes)][offsets])
        used = pa.array(places[full])

        def joined(part: int) -> list[bytes]:
            pieces = pa.array([d[part] for d in distinct], pa.large_string()).take(used)
            lists = pa.LargeListArray.from_arrays(pa.array(before, pa.int64()), pieces)
            return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.large_binary()).to_pylist()

        yield from zip(counts.tolist(), joined(1), joined(2))


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of rows of about SLICE_BYTES, so that memory follows the slice or one longer text."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        before = sizes[row - 1] if row else 0
        last = max(row + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield texts.slice(row, last - row)
        row = last


def encode_texts(documents: DataFrame, tokenizer_path: str, digests: bool = False) -> DataFrame:
    """The rows of ``documents`` (doc_id, text) with n_tokens and the text's tokens.

    The tokens come as ``ids`` (array) and ``decoded``, the text that the tokenizer's decoder makes of
    them without a decoder of its own: the labels joined by spaces. With ``digests``, ids_sha256 and
    decoded_sha256 stand for them: SHA-256 of the decimal ids joined by spaces and of the decoded text.
    A null or empty text has no tokens. Rows are independent: null or repeated ids pass through, and
    other columns are left out.
    """
    with open(tokenizer_path) as lines:
        shared = PerWorker(documents.sparkSession, lines.read(), AutomatonTokenizer)
    found = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"

    def run(batches):
        digest = lambda text: hashlib.sha256(text).hexdigest()
        for batch in batches:
            row = 0
            for texts in _slices(batch.column(1)):
                counts, ids, labels = zip(*shared.get().encode(texts))
                if digests:
                    columns = [pa.array(map(digest, ids)), pa.array(map(digest, labels))]
                else:
                    columns = [pa.array([np.fromstring(i, np.int32, sep=" ") for i in ids], pa.list_(pa.int32())), pa.array(labels).cast(pa.string())]
                names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(counts, pa.int64()), *columns], names)
                row += len(texts)

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, n_tokens long, {found}")


def encode_digests_job(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    path = tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return encode_texts(table(spark, root, "documents"), path, digests=True)
