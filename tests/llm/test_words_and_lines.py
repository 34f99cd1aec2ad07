"""Periodic runs, token alignment and line cleaning against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from spokestat.llm import alignment, jobs, runs, worker_cache
from spokestat.llm.alignment import align_tokenizers
from spokestat.llm.line_cleaning import clean_lines
from spokestat.llm.runs import WordAutomaton, find_runs, text_runs
from spokestat.llm.vocabulary import _byte_letters
from spokestat.llm.worker_cache import held_alone

LONG = " ".join(f"word{i * i % 977}" for i in range(30_000))
ODD = [None, "", " \n ", "one", "a  b\tc", "don't <|endoftext|> <s> 12,5", "é漢字 ½ ﬁ 🙂", "a▁b", "a\n b \n", "x " * 90, "the of a " * 20, LONG]


def _rows(spark, texts, **others):
    """Texts with ids that start from 3, one of them null and one repeated, and columns named as results are."""
    rows = [(i + 3, t, 1, "x") for i, t in enumerate(texts)] + [(None, "to be to be", 1, "x"), (3, "to be", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, links string").repartition(3)


def _all_runs(words, least, times):
    found = []
    for p in range(1, len(words) // times + 1):
        at = 0
        while at + p < len(words):
            end = at
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            own = words[at : end + p]
            if len(own) >= max(least, times * p) and not any(own[q:] == own[:-q] for q in range(1, p)):
                found.append((at, len(own), p))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least, times", [(24, 3), (6, 2), (9, 3)])
def test_runs_equal_brute_force(least, times):
    draw, texts = random.Random(least), []
    for _ in range(400):
        words: list[str] = []
        while len(words) < draw.randint(1, 90):
            piece = [draw.choice("ab" if draw.random() < 0.5 else "abcdefgh") for _ in range(draw.randint(1, 8))]
            words += (piece * draw.randint(1, 9))[: draw.randint(1, 60)]
        texts.append(words)
    for words, (n, found, left) in zip(texts, text_runs([" ".join(w).encode() for w in texts], least, times)):
        assert (n, found) == (len(words), _all_runs(words, least, times))
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        assert left.decode().split() == [w for i, w in enumerate(words) if i not in gone]


def test_runs_of_rows(spark, monkeypatch):
    monkeypatch.setattr(runs, "BLOCK", 100)
    rows = find_runs(_rows(spark, ODD)).collect()
    assert len(rows) == len(ODD) + 2 and sorted(str(r.doc_id) for r in rows).count("3") == 2
    found = {r.doc_id: r for r in rows if r.doc_id != 3}
    assert [tuple(r) for r in found[12].runs] == [(0, 90, 1)] and found[12].collapsed == "x"
    assert [tuple(r) for r in found[13].runs] == [(0, 60, 3)] and found[13].collapsed == "the of a"
    assert found[14].n_words == 30_000 and found[14].runs[0].period == 977 and len(found[14].collapsed.split()) == 977
    assert all(not found[i].runs for i in (4, 5, 6, 7, 8, 9, 10, 11, None))
    assert found[7].collapsed == "a b c"


def test_one_word_over_and_over_takes_few_steps_a_word():
    assert WordAutomaton([1] * 50_000).runs(24, 3) == [(0, 50_000, 1)]


def test_digest_names_the_run_with_the_most_periods(spark):
    text = "a b " * 12 + "c " + "d " * 24 + "e"
    (row,) = jobs.periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    lines = "0,24,2\n25,24,1\n"
    assert row[1:6] == (2, 25, 24, 1, 24_000)
    assert row[6:] == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (lines, "a b c d e"))


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 200)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    library, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    letters = {letter: byte for byte, letter in _byte_letters().items()}

    def spelt(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def ends(tokens):
        return {sum(map(len, tokens[: i + 1])): i for i in range(len(tokens))}

    docs = _rows(spark, ODD[:-1])
    expected, pairs = [], Counter()
    for row in docs.collect():
        a, b = (library.encode(" " + row.text, add_special_tokens=False).ids, pieces.encode(row.text)) if row.text else ([], [])
        texts = [[bytes(letters[c] for c in library.id_to_token(i)) for i in a], [spelt(i) for i in b]]
        if row.text and any(b"".join(t) != f" {row.text}".encode() for t in texts):
            a, b, texts = [], [], [[], []]
        at = [ends(t) for t in texts]
        shared = [(at[0][e], at[1][e]) for e in sorted(at[0].keys() & at[1].keys())]
        links = [(a[i], b[j]) for i, j in shared]
        pairs.update(links)
        groups = [",".join(map(str, a[i + 1 : k + 1])) + "|" + ",".join(map(str, b[j + 1 : m + 1])) for (i, j), (k, m) in zip([(-1, -1), *shared], shared)]
        expected.append((row.doc_id, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    most = {j: max(n for (_, b), n in pairs.items() if b == j) for _, j in pairs}
    got = align_tokenizers(docs, *files).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        ((*e[:4], len(e[4]), sum(pairs[x] == most[x[1]] for x in e[4]), sum(pairs[x] for x in e[4]), e[5]) for e in expected), key=str)


def test_links_are_counted_without_the_vocabularies(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 8)
    links = [np.array(pairs, "<u4").tobytes() for pairs in ([5, 7, 5], [], [7, 5, 5, 5])]
    batch = pa.record_batch({"doc_id": [1, 2, 3], "n_a": [3, 0, 4], "n_b": [3, 0, 4], "n_groups": [3, 0, 4], "groups_sha256": ["x", "", "y"], "links": links})
    known = np.array([5, 7], "<u4"), np.array([10, 4]), np.array([True, False])
    for step, expected in ((alignment._pair_counts, [(5, 10), (7, 4)]),
                           (lambda batches: alignment._rated(batches, *known), [(1, 3, 2, 24), (2, 0, 0, 0), (3, 4, 3, 34)] * 2)):
        held_alone(lambda: "vocabularies")()
        rows = [row for part in step(iter([batch, batch])) for row in part.to_pylist()]
        assert not worker_cache._held
        assert [tuple(row[c] for c in ("doc_id", "n_links", "n_best", "count_sum", "pair", "n") if c in row) for row in rows] == expected


def test_line_counts_equal_brute_force(spark):
    draw = random.Random(2)
    texts = ODD + ["\n".join(" ".join(draw.choice(["a", "b#", "<c>", "déjà"]) for _ in range(draw.randint(0, 9))) for _ in range(12)) for _ in range(60)]
    docs = _rows(spark, texts)
    got = clean_lines(docs)
    expected = []
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        again = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        lines = [line for line in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected.append((row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row.text or "")), len(lines) - len(set(lines)), again,
                         len(words) < 50 or 100 * again > 50 * len(words)))
    assert sorted(map(tuple, got.select(got.columns[:7]).collect()), key=str) == sorted(expected, key=str)


def test_documents_that_lose_too_much_are_rejected(spark):
    def line(n):
        return " ".join(f"quiet{n * k % 89}" for k in range(1, 25)) + "."

    good = "\n".join(map(line, range(2, 7)))
    menu = "Home | News | Sport | Weather | Shop | About us"
    rows = {1: f"{menu}\n{good}\nAll rights reserved 2020", 2: "\n".join([menu, good[:150]] + [line(k).replace(" ", "*** ") for k in range(3, 9)]),
            3: good, 4: "short."}
    got = {r.doc_id: r for r in clean_lines(spark.createDataFrame([*rows.items()], "doc_id long, text string")).collect()}
    assert {i: r.kept for i, r in got.items()} == {1: True, 2: False, 3: True, 4: False}
    assert got[1].clean_text == got[3].clean_text == good and [r.base_failed for _, r in sorted(got.items())] == [False, False, False, True]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert [f.count() for f in (find_runs(none), clean_lines(none), align_tokenizers(none, *files), jobs.periodic_runs(none))] == [0] * 4
