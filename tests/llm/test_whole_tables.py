"""The ready-to-run functions over a folder of small tables, each against a plain computation of its columns.

The tables are made up for the tests.  They hold null and empty texts, a text above
a megabyte, repeated rows, and columns named like those that operators add.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tillroll.llm import decontaminate, exact_dedup, language_model, languages, quality, shingle_join, source_mix, toxicity

from .test_operators import edited, made_up

KIND = "doc_id long, text string, lang string, source string, n_chars long, row_id string, size string, rank string, _label string, found string"
QUESTION = "Which of these made up rivers flows past the old northern mill town"


def folded(text: str | None) -> str:
    """Only A to Z become lower-case; other capitals stay."""
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", folded(text))


def fold(key: int, folds: int) -> int:
    return zlib.crc32(str(key).encode()) % folds


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    found = []
    for k in range(240):
        lang = "bb" if k % 4 == 1 else "aa"
        text = made_up(k, 30 + k % 50, lang) + (" nasty" if k % 3 == 0 else "")
        if k % 5 == 0:
            text = text.upper().replace(" ", " 00 $ ")
        found.append((k, text, lang if k % 7 else None, [None, "é", "b", "a", "c"][k % 5]))
    base = found[1][1]
    found += [(300, base, "bb", "a"), (301, base, "bb", "b"), (301, base, "bb", "b"), (302, edited(base, 2), None, "a"), (303, None, "aa", "a"), (304, "", "aa", "d"),
              (305, " \n", None, None), (306, "!? 12", None, "a"), (307, f"see: {QUESTION.upper()}, {made_up(1, 20)} TWO-words", "aa", "a"), (308, "two words", None, "b"),
              (309, made_up(7, 1000) * 220, "aa", "a")]
    return found


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*row, len(row[1] or ""), "x", "x", "x", "x", "x") for row in rows], KIND).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k % 5 != 0), int(k % 3 == 0)) for k in range(240)] + [(300, None, None), (999, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", QUESTION), ("q2", "Two words"), ("q3", None), ("q4", "?!"), ("q1", QUESTION)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_benchmark_overlap(spark, folder, rows):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))

    windows = defaultdict(set)
    for item, text in (("q1", QUESTION), ("q2", "Two words")):
        own = terms(text)
        for k in range(max(len(own) - 9, 1)):
            windows[tuple(own[k:k + 10])].add(item)
    expected = []
    for key, text, *_ in rows:
        own, hit, items = terms(text), set(), set()
        for size in {len(window) for window in windows}:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k:k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        expected.append((key, len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    assert sum(row[-1] for row in expected) == 2
    assert sorted(tuple(row)[:6] for row in decontaminate.benchmark_overlap(spark, folder).collect()) == sorted(expected)


def test_exact_duplicates(spark, folder, rows):
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[text or ""].append(key)
    found = exact_dedup.exact_duplicates(spark, folder).collect()
    assert sorted((row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in found) == sorted(
        (key, max(own), len(own), hashlib.sha256(text.encode()).hexdigest()) for text, own in groups.items() for key in own)
    assert Counter(row.text_sha256 for row in found if row.kept) == Counter({hashlib.sha256(text.encode()).hexdigest(): 1 for text in groups})
    assert all(row.doc_id == row.keep_id for row in found if row.kept)


def test_near_duplicates(spark, folder, rows):
    sets = {}
    for key, text, *_ in rows:
        own = words_of(text)
        sets[key] = {tuple(own[k:k + 5]) for k in range(max(len(own) - 4, 1))} if own else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {key: new if own == old else own for key, own in group.items()}
    assert group[302] == group[301] == 1
    assert sorted(tuple(row) for row in shingle_join.near_duplicates(spark, folder).select("doc_id", "n_shingles", "component_id").collect()) == sorted(
        (key, len(sets[key]), group[key]) for key, *_ in rows)


def test_mixed_sources(spark, folder, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets, left = {source: (3, 1, 2)[k % 3] for k, source in enumerate(order)}, {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        share = left / sum(weight for source, weight in weights.items() if source not in targets)
        full = [source for source in order if source not in targets and share * weights[source] > 2 * sizes[source]]
        if not full:
            break
        targets |= {source: 2 * sizes[source] for source in full}
        left = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
    targets |= {source: share * weights[source] for source in order if source not in targets}
    source_of, size_of = {key: source for key, _, _, source in rows}, {key: len(words_of(text)) for key, text, *_ in rows}
    found, taken = source_mix.mix_sources(spark, folder).collect(), Counter()
    assert len(found) == len(rows)
    for row in found:
        source = source_of[row.doc_id]
        assert (row.size, row.source_size, row.target) == (size_of[row.doc_id], sizes[source], pytest.approx(float(targets[source])))
        assert row.taken <= 2 * row.size and (not row.size or row.taken % row.size == 0)
        taken[source] += row.taken
    # A source misses its target by half of its largest document at most.
    assert all(abs(taken[source] - targets[source]) <= max(size_of[key] for key in size_of if source_of[key] == source) / 2 + 1 for source in order)
    assert sorted(map(tuple, found)) == sorted(map(tuple, source_mix.mix_sources(spark, folder).collect()))


def test_text_likelihoods(spark, folder, rows):
    tokens = [(key, [*words_of(text), None]) for key, text, *_ in rows]
    counts = Counter(token for key, own in tokens if fold(key, 7) != 2 for token in own)
    total, base = sum(counts.values()), {}
    for key, own in tokens:
        base[key] = (fold(key, 7) == 2, len(own), sum(token in counts for token in own), total,
                     pytest.approx(sum(np.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own)))
    found = language_model.text_likelihoods(spark, folder).collect()
    assert Counter(row.doc_id for row in found) == Counter(key for key, *_ in rows)
    assert all(tuple(row)[1:6] == base[row.doc_id] and row.score < 0 for row in found)


@pytest.mark.parametrize(("scores", "folds", "held_out", "label"), [
    (toxicity.toxicity, 5, 0, lambda k: k % 3 == 0), (quality.quality, 3, 1, lambda k: k % 5 != 0)])
def test_classifiers(spark, folder, rows, scores, folds, held_out, label):
    found = scores(spark, folder).collect()
    assert Counter(row.doc_id for row in found) == Counter(key for key, *_ in rows)
    assert all(row.held_out == (fold(row.doc_id, folds) == held_out) and 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in found)
    unseen = [row for row in found if row.held_out and row.doc_id < 240]
    assert np.mean([row.predicted == label(row.doc_id) for row in unseen]) > 0.95


def test_predicted_languages(spark, folder, rows):
    found = languages.predicted_languages(spark, folder).collect()
    assert Counter(row.doc_id for row in found) == Counter(key for key, *_ in rows)
    assert all(row.held_out == (fold(row.doc_id, 3) == 1) and 0 <= row.score <= 1 for row in found)
    assert {row.doc_id for row in found if row.lang_pred == "und"} == {303, 304, 305, 306}
    assert np.mean([row.lang_pred == ("bb" if row.doc_id % 4 == 1 else "aa") for row in found if row.held_out and row.doc_id < 240]) > 0.95
