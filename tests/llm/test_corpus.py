"""Corpus operators against brute force on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spokestat.llm import mixing, page_text, repeated_passages, subwords, token_files, vector_search
from spokestat.llm.fingerprints import fingerprint_edits
from spokestat.llm.huffman import Codebook, code_lengths
from spokestat.llm.mixing import mix_sources, source_targets
from spokestat.llm.near_duplicates import group_near_duplicates
from spokestat.llm.page_text import extract_main_text, main_text
from spokestat.llm.quality import CELLS, Voters, score_quality
from spokestat.llm.repeated_passages import WINDOW, remove_repeats
from spokestat.llm.subwords import encode_pieces
from spokestat.llm.suffixes import Suffixes
from spokestat.llm.token_counts import count_tokens
from spokestat.llm.token_files import read_token_files, write_token_files
from spokestat.llm.vector_search import top_inner_products, whole_vectors
from spokestat.llm.worker_cache import held_alone

WORDS = "the of river stone Straße déjà 漢字 it's don't 12,5 <|endoftext|> meadow lantern quiet harbour window".split()


def _texts() -> list[str | None]:
    draw = np.random.default_rng(5)
    texts: list[str | None] = [" ".join(draw.choice(WORDS, n)) for n in draw.integers(30, 150, 14)]
    texts += [texts[0], texts[1] + " and more", "x" + texts[2][60:], "the " * 200, None, "", " \n ", "one", "a  b\tc", "é" * 400]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """With a null, empty and blank texts, copies, and columns named as operators name theirs."""
    rows = [(i * 7 + 3, t, f"s{i % 3}" if i % 5 else None, 1, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id int, n_tokens string").repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _by_id(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(docs, texts, name):
    library = Tokenizer.from_file(_file(name))
    got = _by_id(count_tokens(docs, _file(name), limit=50))
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 50) and r.n_bytes == len(texts[i].encode()) for i, r in got.items())


def test_token_files_round_trip(spark, docs, texts, scratch):
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    write_token_files(docs, _file("word_bpe_49k.json"), f"{scratch}/ids", end_id=1)
    got, start = _by_id(read_token_files(spark, f"{scratch}/ids")), 0
    for i in sorted(texts):
        ids = [*library.encode(texts[i], add_special_tokens=False).ids, 1]
        assert (got[i].start, got[i].n_tokens, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_ids_of_many_documents_are_counted_at_once(monkeypatch):
    calls, bincount = [], np.bincount
    monkeypatch.setattr(token_files.np, "bincount", lambda ids: calls.append(len(ids)) or bincount(ids))
    documents = [np.array([i % 7, 40_000], "<u2").tobytes() for i in range(1000)]
    total = token_files._add_counts(np.zeros(3, np.int64), documents, np.dtype("<u2"))
    assert calls == [2000] and total[40_000] == 1000 and total[:7].sum() == 1000 and len(total) == 40_001


@pytest.mark.parametrize("size", [1, 2, 1024, 5000])
def test_huffman_codes_are_limited_and_reversible(size):
    ids = np.random.default_rng(size).zipf(1.2, size) % 3000
    symbols, counts = np.unique(ids, return_counts=True)
    lengths = code_lengths(counts, limit=12)
    assert lengths.max() <= 12 and sum(2.0 ** -int(n) for n in lengths) <= 1
    book = Codebook(symbols, lengths)
    assert book.decode(*book.encode(ids), size).tolist() == ids.tolist()


@pytest.mark.parametrize("many", [5000, 2])
def test_repeated_passages_equal_brute_force(docs, texts, many, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MANY", many)
    got, seen = _by_id(remove_repeats(docs)), set()
    for i in sorted(texts):
        text = texts[i].encode()
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - WINDOW + 1):
            gone[at : at + WINDOW] |= text[at : at + WINDOW] in seen
            seen.add(text[at : at + WINDOW])
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(text), gone.sum(), bytes(np.frombuffer(text, np.uint8)[~gone]))
        assert got[i].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_rows_that_share_an_id_keep_one_copy_of_a_passage(spark):
    draw = np.random.default_rng(8)
    one, two, shared = ("".join(draw.choice(list("abcdefgh "), n)) for n in (300, 150, 120))
    rows = [(4, one), (4, one), (4, one), (5, two + shared), (5, shared), (5, "short"), (5, "short"), (None, one), (None, one), (9, one)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = {i: sorted(bytes(r.kept).decode() for r in got if r.doc_id == i) for i in (4, 5, 9, None)}
    assert kept[4] == ["", "", one] and kept[9] == [""] and kept[None] == [one, one]
    assert kept[5] in (sorted(["", two + shared, "short", "short"]), sorted([two, shared, "short", "short"]))
    assert all(r.n_bytes - r.n_removed == len(r.kept) and r.n_spans == (r.n_removed > 0) for r in got)


def test_no_task_sorts_all_surroundings_of_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MANY", 20)
    sizes, sort = spark.sparkContext.accumulator(0), repeated_passages.first_windows

    def counted(anchors, *rest):
        sizes.add(int((np.unique(anchors, return_counts=True)[1] > 20).sum()))
        return sort(anchors, *rest)

    monkeypatch.setattr(repeated_passages, "first_windows", counted)
    draw = np.random.default_rng(9)
    notice, *own = ("".join(draw.choice(list("abcdefgh "), 150)) for _ in range(121))
    rows = [(i, own[2 * i] + notice + own[2 * i + 1]) for i in range(60)]
    got = _by_id(remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in rows:
        left = bytes(got[i].kept).decode()
        assert left == text if i == 0 else len(left) <= 300 and left[:140] == text[:140] and left[-140:] == text[-140:]
    assert sizes.value == 0


def test_suffixes_sort_like_their_bytes():
    data = np.random.default_rng(2).integers(0, 2, 400).astype(np.uint8)
    starts, groups = np.arange(400), np.arange(400) % 3
    order, shared = Suffixes(data, starts, 400 - starts, groups).sort()
    text = data.tobytes()
    assert order.tolist() == sorted(range(400), key=lambda i: (groups[i], text[i:]))
    assert all(n < 0 or text[a : a + n] == text[b : b + n] for a, b, n in zip(order, order[1:], shared[1:]))


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = text.encode().lower().split()
        sets[i] = {tuple(words[a : a + size]) for a in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                    group[i] = group[j] = min(group[i], group[j])
    got = _by_id(group_near_duplicates(docs, size, percent))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_fingerprints_follow_generalised_jaccard(docs, texts):
    got, order = _by_id(fingerprint_edits(docs)), sorted(texts)
    for i, j in zip(order, order[1:] + order[:1]):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[: len(text) - half] + texts[j][:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, got[i].near_edited), (texts[j], got[i].near_next)):
            a, b = Counter(text.split()), Counter(other.split())
            exact = sum((a & b).values()) / sum((a | b).values()) if a | b else 1
            assert abs(near - exact) < 0.3
    assert len({(texts[i], got[i].fingerprint) for i in texts}) == len(set(texts.values()))


@pytest.mark.parametrize("chunk", [200_000, 150])
def test_subword_ids_equal_the_library(docs, texts, chunk, monkeypatch):
    monkeypatch.setattr(subwords, "CHUNK", chunk)  # the small one cuts texts within words
    library = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    got = _by_id(encode_pieces(docs, _file("piece_bpe_32k.model")))
    assert {i: list(r.ids) for i, r in got.items()} == {i: library.encode(t) for i, t in texts.items()}
    assert all(r.restored for r in got.values())


def test_subword_scan_looks_each_ending_up_once():
    with open(_file("piece_bpe_32k.model"), "rb") as file:
        pieces = subwords.Pieces(file.read())
    ids = pieces.encode("the quiet harbour windows")
    pieces.words.clear()
    pieces.number = {}  # a second scan needs no more of the vocabulary
    assert pieces.encode("the quiet harbour windows") == ids


def test_quality_is_learnt_from_labels(spark):
    draw = np.random.default_rng(3)
    texts = [" ".join(draw.choice(WORDS, 60)) if i % 2 else " ".join(w.upper() + "!!" for w in draw.choice(WORDS, 60)) for i in range(120)]
    docs = spark.createDataFrame([*enumerate(texts), (500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(81, None), (9999, 1)], "doc_id long, label int")
    got = _by_id(score_quality(docs, labels))
    assert all(got[i].predicted == i % 2 for i in range(80, 120))
    assert got[500].score == pytest.approx(0.5)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_is_fitted_without_copies_of_the_features():
    rows = np.random.default_rng(4).random((12_000, CELLS + 1), np.float32)
    tracemalloc.start()
    try:
        Voters.fit(rows, np.arange(len(rows)) % 2)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < rows.nbytes


@pytest.mark.parametrize("rows", [50_000, 40])
def test_vector_search_equals_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", rows)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    values = np.random.default_rng(1).normal(size=(200, 6)).round(1)
    data = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (950, [1.0, None]), (1000, [float("nan")] * 6)]
    vectors = whole_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>"), 256)
    whole = np.floor(256 * values.astype(np.float32).astype(float))
    expected = []
    for q in range(0, 200, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, top_inner_products(vectors, F.col("id") % 50 == 0, 5).collect())) == expected


def test_repeated_vectors_count_once(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [9.0, 9.0]), (1, [9.0, 9.0]), (2, [5.0, 5.0]), (3, [4.0, 1.0]), (3, [8.0, 8.0])]
    got = top_inner_products(spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") == 0, 3).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 27), (0, 2, 2, 15), (0, 3, 3, 6)]


def test_workers_hold_one_model_at_a_time():
    made = []
    first, second = (held_alone(lambda x, name=name: made.append((name, x)) or [name]) for name in "ab")
    assert first(1) is first(1) and second(1) == ["b"] and first(1) == ["a"]
    assert made == [("a", 1), ("b", 1), ("a", 1)]


def test_main_text_leaves_out_the_rest_of_the_page(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article><h1>Stone &amp;  river</h1>"
        "<p>Quiet <b>har</b>bour<p>A lantern.<div class='ad'>Buy now</div></article><div class='comments'>Nice</div><footer>2020</footer>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>")], "page_id long, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    text = "Stone & river\nQuiet harbour\nA lantern."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


@pytest.mark.parametrize("others", [22, 400])
def test_main_text_is_found_among_more_words_of_other_things(spark, others):
    page = (
        "<body class='home'><div class='wrapper'><nav>{0}</nav><article><h1>Harbour</h1><p>Quiet stone by the river, a lantern"
        " and a meadow in the evening.</p><p>End</p></article><div class='links'>{0}</div><footer>{0}</footer></div>"
    ).format("menu " * (others // 3))
    got = extract_main_text(spark.createDataFrame([(i, page) for i in range(300)], "page_id long, html string")).collect()
    assert {r.text for r in got} == {"Harbour\nQuiet stone by the river, a lantern and a meadow in the evening.\nEnd"}


def test_adverts_within_articles_are_left_out_of_many_pages_too(spark):
    page = (
        "<body class='comments'><article class='post'><header><h1>Harbour</h1></header><p>Quiet stone by the river.</p><div class='ad'>"
        + "buy " * 12 + "</div><p>A lantern in the evening.</p><div class='comments'>" + "nice " * 12 + "</div></article>"
    )
    got = extract_main_text(spark.createDataFrame([(i, page) for i in range(600)], "page_id long, html string")).collect()
    assert {r.text for r in got} == {"Harbour\nQuiet stone by the river.\nA lantern in the evening."}


@pytest.mark.parametrize("copies", [1, 3000])
def test_main_text_is_the_same_in_a_table_of_any_size(spark, copies):
    others = "".join(f"<{tag} class='{name}'>one two three four five</{tag}>" for tag, name in (("aside", "sidebar"), ("div", "notice"), ("footer", "end")))
    page = f"<body><div class='top'>Home</div><article><header><h1>Harbour</h1></header><p>Quiet stone by the river.</p>{others}<p>A lantern.</p></article>{others}"
    got = extract_main_text(spark.createDataFrame([(i, page) for i in range(copies)], "page_id long, html string")).collect()
    assert {r.text for r in got} == {"Harbour\nQuiet stone by the river.\nA lantern."}


@pytest.mark.parametrize("part", ["<a ", "<a \"", "<b>", "<script ", "<! ", "<p><i></b>"])
def test_long_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    main_text(part * (1_000_000 // len(part)), np.zeros(page_text.ANY + 1))
    assert time.process_time() - start < 30  # seconds; in the square of the length it would be hours


def test_rare_class_words_do_not_count_as_other_names(spark):
    # Made-up pages; these numbers have the same short hash as "promo" and "footer".
    rows = [(n, f"<body class='postid-{n}'><article><p>A quiet harbour with a lantern.</p></article>") for n in (2628, 2967, 1)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert {r.text for r in got} == {"A quiet harbour with a lantern."}


@pytest.mark.parametrize("shard", [100_000, 20])
def test_mixed_sources_come_near_their_targets(spark, shard, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_ROWS", shard)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rows = [(i, f"s{i % 4}" if i % 9 else None, zlib.crc32(str(i).encode()) % 90) for i in range(600)] + [(600, "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int")
    got = _by_id(mix_sources(docs, "words"))
    sizes = Counter()
    for _, source, words in rows:
        sizes[source] += words or 0
    targets = source_targets(dict(sizes), (5, 2, 1), 1.5, 2.0)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    taken = Counter()
    for i, source, _ in rows:
        assert got[i].target == pytest.approx(targets[source]) and got[i].taken <= 2 * got[i].size
        taken[source] += got[i].taken
    assert all(abs(taken[s] - t) < 0.03 * t for s, t in targets.items())
    assert got == _by_id(mix_sources(docs.repartition(7), "words"))


def test_pipeline_stages_keep_rows_whose_id_is_null_or_repeats(spark, scratch):
    draw = np.random.default_rng(4)
    texts = [" ".join("".join(draw.choice(list("abcdefgh"), 5)) for _ in range(60)) for _ in range(12)]
    ids = [None, None, 5, 5, 5, 6, 7, 7, 8, 9, 10, 11]
    rows = [(i, t, f"l{n}", f"s{n % 2}", len(t)) for n, (i, t) in enumerate(zip(ids, texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(9, 1), (10, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("quality", "near duplicates", "repeated passages"):
        assert Counter(map(tuple, stages[name](spark, docs, scratch).collect())) == Counter(rows)
    copies = Counter(map(tuple, stages["source mix"](spark, docs, scratch).collect()))
    assert copies.keys() <= set(rows) and max(copies.values()) <= 2 and 16 <= copies.total() <= 20
    assert stages["subword ids"](spark, docs, scratch).count() == len(rows)

    # Another text of id 5 repeats the one of id 3; that takes nothing from its namesakes.
    more = docs.unionByName(docs.where("lang = 'l2'").withColumn("doc_id", F.lit(3).cast("long")))
    left = stages["near duplicates"](spark, more, scratch).collect()
    assert Counter(r.text for r in left) == Counter(texts) and 3 in {r.doc_id for r in left}


def test_passages_and_parts_of_characters_are_cut_in_one_python_step(spark, scratch):
    # Made-up texts: "\u00e9" and "\u00e8" share their first byte, so a cut leaves half of the second.
    passage = "".join(np.random.default_rng(6).choice(list("abcdefgh "), 120))
    rows = [(1, f"{passage}\u00e9", "en", "s", 121), (2, f"\ufffd{passage}\u00e8 end", "en", "s", 126), (3, None, "en", "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.cut_repeated_passages(spark, docs, scratch)
    assert {r.doc_id: (r.text, r.n_chars) for r in left.collect()} == {1: (rows[0][1], 121), 2: ("\ufffd end", 5), 3: ("", 0)}
    # A second step would give each task two Python workers that hold its texts.
    assert "EvalPython" not in left._jdf.queryExecution().executedPlan().toString()


def test_empty_tables_give_empty_results(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, words int")
    write_token_files(docs, _file("word_bpe_49k.json"), f"{scratch}/none", end_id=1)
    results = [
        count_tokens(docs, _file("word_bpe_49k.json"), 1), read_token_files(spark, f"{scratch}/none"), remove_repeats(docs),
        group_near_duplicates(docs), fingerprint_edits(docs), encode_pieces(docs, _file("piece_bpe_32k.model")),
        score_quality(docs, docs.select("doc_id", F.lit(1).alias("label"))), mix_sources(docs, "words"),
        extract_main_text(docs.select("doc_id", F.col("text").alias("html"))),
        top_inner_products(spark.createDataFrame([], "id long, vector array<double>"), F.col("id") == 0, 3),
    ]
    assert [df.count() for df in results] == [0] * 10
