"""Tokens of the compiled automaton against the tokenizers library. All texts are made up for the tests."""

import hashlib
import itertools
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from riskfold.llm.merge_automaton import AutomatonTokenizer, TokenAutomaton, encode_texts

PATH = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def _merged(word, ranks):
    """Plain BPE: merge the lowest-ranked pair, leftmost first, until none is left."""
    parts = list(word)
    while True:
        pairs = [(ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]
        if not pairs:
            return parts
        i = min(pairs)[1]
        parts[i : i + 2] = ["".join(parts[i : i + 2])]


@pytest.mark.parametrize("seed", range(12))
def test_random_merges_equal_plain_merging(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b", "c"], []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    automaton = TokenAutomaton({t: i for i, t in enumerate(tokens)}, merges)
    for size in range(1, 8):
        for word in map("".join, itertools.product("abc", repeat=size)):
            assert [automaton.label[i] for i in automaton.encode(word)] == _merged(word, ranks)


def test_texts_equal_the_library(spark):
    rng = random.Random(3)
    signs = "aAȩ́́   \x1c\x1d\x85Σς日本語ßİ1²½_-'s'LL\U0001f600‍٣\t\n\r\x0b\x00.,!?"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [" ".join("".join(rng.choice("aeinorstlh") for _ in range(rng.randint(1, 12))) for _ in range(40)) for _ in range(50)]
    texts += [None, "", " ", "<|endoftext|> text", "same", "same", "a" * 4000, "!" * 4000, "long words " * 60_000]
    library = Tokenizer.from_file(PATH)
    library.encode_special_tokens = True
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, (None, "no id", "x"), rows[1]], "doc_id long, text string, n_tokens string").repartition(3)
    plain = encode_texts(documents, PATH).collect()
    digests = encode_texts(documents, PATH, digests=True).collect()
    assert len(plain) == len(digests) == len(texts) + 2
    for row, digest in zip(sorted(plain, key=lambda r: (r.doc_id is None, r.doc_id)), sorted(digests, key=lambda r: (r.doc_id is None, r.doc_id))):
        ids = library.encode((texts[row.doc_id] if row.doc_id is not None else "no id") or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.ids, row.n_tokens, row.decoded) == (ids, len(ids), decoded)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (digest.doc_id, digest.n_tokens, digest.ids_sha256, digest.decoded_sha256) == (row.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(decoded))


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_other_models_are_refused():
    definition = json.loads(open(PATH).read())
    definition["model"]["ignore_merges"] = True
    with pytest.raises(ValueError):
        AutomatonTokenizer(json.dumps(definition))
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json") as lines, pytest.raises(ValueError):
        AutomatonTokenizer(lines.read())
