"""The corpus operators against brute force and round trips. All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from riskfold.llm import archives, byte_pairs, fingerprints, line_dedup, near_duplicates, packing, quality, quotations, token_index
from riskfold.llm.main_text import extract_main_text, main_text

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, source string, text_hash int"


def _texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    line = lambda n: " ".join(word() for _ in range(n))
    base = [line(70) + "\n" + line(40) for _ in range(12)]
    texts = []
    for text in base:
        texts += [text, text]
        for edits in (1, 2, 4, 9):
            words = text.split(" ")
            for _ in range(edits):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
        first, second = text.split("\n")
        texts += [first + "\nmore " + second, second + "\n" + line(12) + "\n" + second, text.upper()]
    return [*texts, None, "", " \n\t", "one", "one", "two words", "word " * 30_000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "h" if i % 3 else None, 7) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id " * 30, "h", 7), rows[3]], DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_brute_force(documents, empty):
    sets = []
    for text in _texts():
        w = WORDS.findall(_lower(text))
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.group_near_duplicates(documents, width=4).collect()
    assert len(rows) == len(sets) + 2
    for row in rows:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_pipeline_stages_judge_rows_with_null_and_repeated_ids(spark):
    import corpus_pipeline

    own = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(1, own("a")), (2, own("b")), (2, own("a")), (2, "bad"), (None, own("c")), (None, own("d")), (None, "bad")]
    docs = spark.createDataFrame([(i, t, "h", len(t)) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    good = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in good.collect()) == sorted((i or 0, t) for i, t in rows if t != "bad")
    one = corpus_pipeline.keep_one_of_each_group(spark, good, "")
    assert one.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in one.collect()) == [(0, own("c")), (0, own("d")), (1, own("a")), (2, own("b"))]


def test_intermediate_tables_with_whole_texts_are_compressed_well(spark, documents):
    import corpus_pipeline

    for stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.pack):
        files = stage(spark, documents, "").inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_whole_pipeline(spark, tmp_path):
    import corpus_pipeline

    own = lambda name: " ".join(f"{name}{k}" for k in range(120))
    near = own("a").replace("a60 ", "x ")
    rows = [(1, own("a")), (2, near), (3, own("a")), (4, own("b")), (4, own("c")), (None, own("d")), (5, "bad"), (6, None)]
    # Columns of the caller, named like ones the operators use inside.
    extra = ["_id", "_content", "_lines", "_text", "_group", "_place", "_room", "own", "content", "kept", "n_words"]
    schema = ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *[f"{c} int" for c in extra]])
    docs = spark.createDataFrame([(i, t, "en", "h", len(t or ""), *[7] * len(extra)) for i, t in rows], schema)
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert packed.columns == [*docs.columns, "n_tokens", "bucket", "batch", "slot"]
    found = packed.collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, own("d")), (1, own("a")), (4, own("b")), (4, own("c"))]
    assert all(r[c] == 7 for r in found for c in extra) and len({(r.batch, r.slot) for r in found}) == 4
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_repeated_lines_equal_brute_force(documents, empty):
    seen, want = [], {}
    near = lambda a, b: a == b or (abs(len(a) - len(b)) < 2 and any(a[:i] + a[i + (len(a) >= len(b)) :] == b[:i] + b[i + (len(b) >= len(a)) :] for i in range(max(len(a), len(b)))))
    for i, text in enumerate(_texts()):
        kept = []
        for line in (text or "").split("\n"):
            w = WORDS.findall(_lower(line))
            if not w or not any(w == v or (j < i and min(len(w), len(v)) >= 8 and near(w, v)) for j, v in seen):
                kept.append(line)
            seen.append((i, w))
        want[i] = None if text is None else "\n".join(kept)
    got = line_dedup.remove_repeated_lines(documents)
    assert got.columns == [*documents.columns, "n_removed"]
    rows = got.collect()
    assert len(rows) == len(want) + 2 and all(row.text == want[row.doc_id] for row in rows if row.doc_id is not None)
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_short_repeated_lines(spark):
    texts = ["Some License, Version 2.0.\n\nfirst", "some license,  Version 2.0.\n\nsecond", "Some License, Version 3.0.\n\nthird\nthird"]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in got] == [(texts[0], 0), ("\nsecond", 1), ("Some License, Version 3.0.\n\nthird", 1)]


def test_quality_measures_and_verdicts(spark, documents, empty):
    for row in quality.quality_verdicts(documents).collect():
        text = "no id " * 30 if row.doc_id is None else _texts()[row.doc_id] or ""
        w = WORDS.findall(text)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        uses = collections.Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if uses[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(w) < 50 or 2 * len(covered) > len(w)) and row.kept == (not row.base_failed)
    notice = "\n".join(f"notice number {n} of this site applies to you" for n in range(10))
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    rows = [(i, notice + "\n" + own(i, 20 if i < 30 else 200), "site", 0) for i in range(60)]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert kept == {i: i >= 30 for i in range(60)}
    assert quality.quality_verdicts(empty).count() == 0


def test_frequent_lines_of_any_length_are_cut(spark, empty):
    notice = "This long notice stands on every page of the site. " * 8
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    rows = [(i, own(i, 20 if i < 30 else 200) + "\n" + notice + "\n\nlast " + own(i, 3), "site", i) for i in range(60)]
    good = quality.good_documents(spark.createDataFrame(rows, DOCUMENTS))
    assert good.columns == ["doc_id", "text", "source", "text_hash"]
    assert sorted(map(tuple, good.collect())) == [(i, own(i, 200) + "\n\nlast " + own(i, 3), "site", i) for i in range(30, 60)]
    assert quality.good_documents(empty).count() == 0


def test_archives_round_trip(spark):
    page = "<p>" + "page é " * 40
    rows = [(5, "u", page), (3, "u3", page), (9, None, page), (4, "x", "short"), (6, "x", "short"), (7, "y", None), (None, "z", page), (3, "u3", page), (8, "v", page * 2000)]
    pages = spark.createDataFrame(rows, "record_id long, target_uri string, payload string")
    got = archives.read_archives(spark, archives.write_archives(pages)).collect()
    want = []
    for i, uri, text in rows:
        data = (text or "").encode()
        original = 3 if text == page and i in (5, 9) else None
        want.append((i, uri, "revisit" if original else "response", original, len(data), hashlib.sha256(data).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert archives.read_archives(spark, archives.write_archives(pages.limit(0))).count() == 0


def test_main_text(spark):
    article = "<h1>Title &amp; more</h1><p>First <b>par</b>t.<p>Second\n part.</p>"
    around = "<nav><a href=/>Home</a></nav>{}<div class='comments'><p>I disagree with all of this, every word of it.</p></div><footer>Legal text of the site</footer>"
    assert main_text(around.format(f"<article>{article}</article>")) == "Title & more First part. Second part."
    long = "<p>" + "Words of the story go on. " * 8 + "</p>"
    assert main_text(around.format(f"<div>{long}{long}</div>")) == " ".join(["Words of the story go on."] * 16)
    first, second = "a" * 200, "b" * 300
    foot = "<div>Short line of the site</div>"
    assert main_text(f"{foot}<div><p>{first}</p><ul><li>Milk</li><li>Eggs</li></ul><p>{second}</p></div>{foot}") == f"{first} Milk Eggs {second}"
    assert main_text(f"<div><p>{first}</p><div class=ad><div>Buy</div></div><p>End.</p><p>{second}</p></div>{foot}") == f"{first} End. {second}"
    links = "<p><a href='more'>More</a></p>" * 5
    assert main_text(f"<div><p>{first}</p>{links}<p>{second}</p></div>{foot}") == f"{first} {second}"
    rows = spark.createDataFrame([(1, "<p>é ü</p>"), (2, None), (3, ""), (None, "<script>x</script>")], "page_id long, html string")
    assert [tuple(r) for r in extract_main_text(rows).collect()] == [(1, "é ü", 3), (2, "", 0), (3, "", 0), (None, "", 0)]


STORY = "<h1>A title</h1><p>" + "Words of the story go on. " * 9 + "</p><p>Short end.</p>"
PLAIN = "A title " + " ".join(["Words of the story go on."] * 9) + " Short end."
LEGAL = "<footer>Legal text of the site that is long enough to look like an article if it were one.</footer>"


@pytest.mark.parametrize("mark", ["article", "div", "main"])
@pytest.mark.parametrize(
    "page",
    [
        "<body><div class='site has-sidebar'>{}</div>" + LEGAL,
        "<form action=/ method=post><div>{}</div></form>" + LEGAL,
        "<head><title>Site</title><meta name=a>{}",
        "{}<article class='comment'><p>" + "I disagree with this. " * 40 + "</p></article>",
        "<div id=comments><p>" + "I disagree with this. " * 40 + "</p></div>{}",
        "<div class=related><p>Another story that may be of interest to the reader</p></div>{}" + LEGAL,
    ],
)
def test_main_text_of_common_layouts(page, mark):
    assert main_text(page.format(f"<{mark}>{STORY}</{mark}>")) == PLAIN


def test_given_pages_need_no_marks(spark, sf001):
    pages = [r.html or "" for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect()]
    same = [main_text(h) == main_text(re.sub(r"<(/?)(article|main)\b", r"<\1div", h)) for h in pages]
    assert sum(same) >= 0.99 * len(same)


def test_main_text_of_deep_and_empty_tables(spark):
    assert main_text("<div>" * 20_000 + STORY) == PLAIN
    assert main_text("<div>Words of this part. " * 5_000).count("part.") == 5_000
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_merge_replay_equals_the_library(spark, documents):
    import tiktoken

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    with open(path) as lines:
        ranks = byte_pairs.read_ranks(lines)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choice("aaabtheinor  \n\t's漢🙂é\x1c\x85\xa0019.,!-") for _ in range(rng.randint(0, 50))) for _ in range(3000)] + ["a" * 700, " " * 90]
    replay = byte_pairs.MergeReplay(ranks)
    for text, ids in zip(texts, replay.encode_all(texts)):
        assert ids == library.encode_ordinary(text) and replay.decode(ids) == text.encode()
    for row in byte_pairs.encode_texts(documents.where("doc_id IS NOT NULL"), path).collect():
        assert row.ids == library.encode_ordinary(_texts()[row.doc_id] or "")


def test_wavelet_matrix_and_token_shards(spark, documents, empty):
    from tokenizers import Tokenizer

    ids = np.random.default_rng(1).integers(0, 700, 3000).astype(np.uint16)
    matrix = token_index.WaveletMatrix.of(ids)
    assert (matrix.tokens() == ids).all() and matrix.rank(5000, 3000) == 0
    for i in range(0, 3000, 83):
        before = int((ids[:i] == ids[i]).sum())
        assert (matrix.access(i), matrix.rank(int(ids[i]), i), matrix.select(int(ids[i]), before)) == (ids[i], before, i)
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library, start = Tokenizer.from_file(path), 0
    library.encode_special_tokens = True
    unique = documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    shards = token_index.write_token_shards(unique, path, shard_bytes=20_000)
    rows = token_index.with_global_starts(token_index.read_token_shards(spark, shards)).orderBy("doc_id").collect()
    for row, text in zip(rows, _texts(), strict=True):
        tokens = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        start += len(tokens)
    assert token_index.read_token_shards(spark, token_index.write_token_shards(empty, path)).count() == 0


def test_shards_of_null_and_repeated_ids(spark):
    texts = {(None, "first"), (None, "second"), (7, "Third one"), (7, None), (8, "Cafe\u0301 H\u0331 \x1c x")}
    docs = spark.createDataFrame(sorted(texts, key=repr) * 2, "doc_id long, text string")
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rows = token_index.with_global_starts(token_index.read_token_shards(spark, token_index.write_token_shards(docs, path, shard_bytes=10))).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None] * 4 + [7] * 4 + [8] * 2
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]


def test_words_reach_the_library_once_and_split():
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    with open(path) as lines:
        cached = token_index.CachedTokenizer(lines.read())
    # The pre-tokenizer's slow pattern has done its work before the library gets a word.
    assert "Regex" not in cached.plain.to_str()
    text = "It's O'Neil's 'sorry' we'LL-x'll 12ab34 (\u00c9t\u00e9's)... ''s 's' a\nb\n\n#5%"
    library = Tokenizer.from_file(path)
    for _ in range(2):
        ids, sizes = cached.encode(pa.array([text, "", text.upper()]), 2)
        want = [[*library.encode(t, add_special_tokens=False).ids, 2] for t in (text, "", text.upper())]
        assert ids.tolist() == sum(want, []) and sizes.tolist() == list(map(len, want))


def test_shards_are_ordered_by_their_number(spark):
    rows = [(n, n, 0, 1 + n % 3, 0) for n in (99_998, 99_999, 100_000, 100_001)]
    found = token_index.with_global_starts(spark.createDataFrame(rows, "shard long, doc_id long, own_start long, n_tokens long, ids_crc32 long"))
    sizes = [r[3] for r in rows]
    assert [r.start for r in found.orderBy("doc_id").collect()] == [0, *np.cumsum(sizes)[:-1]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_ids_equal_the_library(name):
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = [t or "" for t in _texts()] + ["", "  two  blanks\n", "Cafe\u0301 H\u0331 a\x1cb", "\u00a0x\u2003y"]
    with open(path) as lines:
        definition = lines.read()
    ids, sizes = token_index.CachedTokenizer(definition).encode(pa.array(texts), 2)
    want = [[*library.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert ids.tolist() == [i for w in want for i in w] and sizes.tolist() == list(map(len, want))
    assert token_index.CachedTokenizer(definition, counts=True).lengths(pa.array(texts)).tolist() == [len(w) - 1 for w in want]


def test_fingerprints(documents, empty):
    texts = [t or "" for t in _texts()]
    rows = fingerprints.compare_with_edit(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).orderBy("doc_id").collect()
    prints = {}
    for row, text, after in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint and 0 <= row.near_next <= 1
        assert (row.edited_fingerprint == row.fingerprint) == (edited == text)
        assert len(text) < 100 or row.near_edited > 0.3
    assert len(set(prints.values())) == len(prints)
    assert fingerprints.compare_with_edit(documents).where("doc_id IS NULL AND edited_sha256 IS NULL").count() == 1
    assert fingerprints.compare_with_edit(empty).count() == 0


def test_differing_branches_are_located(spark):
    old = "One. Two.\nThree.\n\nFour.\nFive. Six. Seven.\n\nEight."
    edits = [(old, []), (old.replace("Six", "6"), [(1, 1, [1])]), (old.replace("One", "1") + "\nNine.", [(0, 0, [0]), (2, 1, [0])]), (old + "\n\nTen.", [(3, 0, [0])])]
    rows = spark.createDataFrame([(i, old, new) for i, (new, _) in enumerate(edits)], "i int, old string, new string")
    found = rows.select("i", fingerprints.differences(fingerprints.tree_of(rows.old), fingerprints.tree_of(rows.new)).alias("d")).collect()
    assert {r.i: [tuple(x) for x in r.d] for r in found} == {i: places for i, (_, places) in enumerate(edits)}


def test_packing(spark):
    import itertools

    import pandas as pd

    lengths = [1, 2, 2, 3, 8, 9, 20, 21, 50]
    padded = lambda bounds: sum(min(b for b in bounds if b >= n) for n in lengths)
    histogram = pd.Series(lengths).value_counts().sort_index()
    bounds = packing.optimal_bounds(pd.DataFrame({"longest": histogram.index, "documents": histogram.values}), 3)
    assert padded(bounds) == min(padded(c) for c in itertools.combinations(set(lengths), 3) if 50 in c)
    rows = spark.createDataFrame([(i % 400, None if i == 7 else i % 97 * 11) for i in range(900)], "doc_id long, n_tokens long")
    packed = packing.pack_batches(rows, buckets=5, token_budget=3000).toPandas()
    assert len(packed) == 900 and (packed.bucket >= packed.n_tokens).all() and not packed.duplicated(["batch", "slot"]).any()
    assert (packed.groupby("batch").bucket.sum() <= 3000).all() and packed.bucket.nunique() <= 5
    assert packing.pack_batches(rows.limit(0)).count() == 0


def test_packed_lengths_are_token_counts(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    texts = ["https://example.org/" + "a1b2-c3d4/" * 50, "漢字" * 40, "Two words", "", None]
    rows = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in packing.with_token_counts(rows).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in [*enumerate(texts), (None, "no id")]}
    assert got[0] > 100


def test_quotation_linking(spark):
    rows = [
        (1, "s", 1, "Shall we meet?\nOn Monday?"),
        (2, "s", 2, "> Shall we  meet?\n> On Monday?\nYes."),
        (3, "s", 3, "> > On Monday?\n> Yes.\nGood."),
        (4, "other", 4, "> Yes.\nUnrelated."),
        (5, "s", 5, None),
        (None, "s", 6, "x"),
        (2, "s", 2, "> Shall we  meet?\n> On Monday?\nYes."),
    ]
    messages = spark.createDataFrame(rows, "message_id long, topic string, sent long, text string")
    got = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in quotations.link_quotations(messages).collect()}
    assert got == {1: (1, None, 0, "Shall we meet?\nOn Monday?"), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Good."), 4: (4, None, 0, "Unrelated."), 5: (5, None, 0, ""), None: (None, None, 0, "x")}
    assert quotations.link_quotations(messages.limit(0)).count() == 0


def test_passages_of_several_authors(spark):
    rows = [
        (1, 1, "Kind regards from all of us here"),
        (2, 1, "Lunch?\nKind regards from all of us here"),
        (3, 1, "Shall we sell?"),
        (4, 2, "> Lunch?\n> Kind regards from all of us here\nYes."),
        (5, 2, "> Shall we sell?\nYes."),
        (6, 3, "> > Shall we sell?\n> Yes.\nDone."),
        (7, 3, "> > Lunch?\n> Yes.\nSee you."),
    ]
    messages = spark.createDataFrame(rows, "message_id long, sent long, text string").selectExpr("*", "'s' AS topic")
    got = {r.message_id: r.parent_id for r in quotations.link_quotations(messages).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 2, 5: 3, 6: 5, 7: 4}


def test_deeper_quotes_link_where_the_parent_is_missing(spark):
    rows = [
        (1, 1, "Shall we sell?"),
        (2, 2, "> Shall we sell?\nNot yet."),
        (4, 4, "> > > Shall we sell?\n> > Not yet.\n> This message is missing.\nFine."),
        (5, 5, "> > > > Shall we sell?\nAnd now?"),
    ]
    messages = spark.createDataFrame(rows, "message_id long, sent long, text string").selectExpr("*", "'s' AS topic")
    got = {r.message_id: (r.conversation_id, r.parent_id) for r in quotations.link_quotations(messages).collect()}
    assert got == {1: (1, None), 2: (1, 1), 4: (1, 2), 5: (1, 1)}


def test_components_of_chains_stars_and_rings(spark):
    from riskfold.llm.graph import components

    chain = [(i * 7 % 23, (i + 1) * 7 % 23) for i in range(22)]
    star = [(150, i) for i in range(100, 120)]
    ring = [(200 + i, 200 + (i + 1) % 6) for i in range(6)]
    found = components(spark.createDataFrame(chain + star + ring + [(300, 300)], "a long, b long")).collect()
    want = {i: 0 for i in range(23)} | {i: 100 for i in [*range(100, 120), 150]} | {i: 200 for i in range(200, 206)}
    assert len(found) == len(want) and dict(map(tuple, found)) == want
