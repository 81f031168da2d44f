"""Quality rules, lexical search and periodic runs against brute force, on rows invented for the tests."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import lexical, periodic, quality_rules
from strata.llm.words import words_of

SCHEMA = "doc_id long, text string, row string, runs string, n_words int, shard int, term string, key string"
CLASH = ("r", "x", -1, 7, "t", "k")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _prose(rng, n, words=300):
    # Low numbers are frequent, as common words are.
    return " ".join(f"w{int(words * rng.random() ** 3)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    line = _prose(rng, 12)
    fixed = ["", None, " \t\n", "Één  woord", f"{line}\n{line}\n \n{line} \n{line}", "loop " * 400, "a b c " * 20 + "d",
             "# | # | # | " * 3 + _prose(rng, 30), _prose(rng, 40).upper(), _prose(rng, 20_000), "x" * 100_000]
    return fixed + fixed[:6] + [_prose(rng, rng.randrange(1, 120)) for _ in range(500)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, *CLASH) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _measures(text):
    words, seen, copies = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    phrases = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if phrases[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(covered)


def test_quality_measures_match_brute_force(docs, texts):
    found = quality_rules.judge_quality(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        want = _measures(texts[r.row.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.row.n_words == -1 and not (r.base_failed and r.rejected_by)


def test_order_of_quality_rules_never_changes_the_verdict(texts):
    rules, sample = list(quality_rules.RULES), pa.array(texts)
    alive = np.ones(len(texts), dtype=bool)
    kept = quality_rules.first_rejection(sample, rules, alive) < 0
    assert 0 < kept.sum() < len(texts)
    single = np.array([rule.rejects(sample) for rule in rules])
    assert (kept == ~single.any(axis=0)).all()
    for seed in range(5):
        random.Random(seed).shuffle(rules)
        assert (kept == (quality_rules.first_rejection(sample, rules, alive) < 0)).all()


@pytest.mark.parametrize("rule, text", [
    (quality_rules.many_symbols, "a# b# c d"), (quality_rules.few_wordlike, "a | b | c"), (quality_rules.shouting, "LOUDER text"),
    (quality_rules.stuttering, "so so so what"), (quality_rules.mostly_digits, "12345 a"), (quality_rules.repeated_lines, "a\na\na"),
    (quality_rules.cut_off_lines, "more...\nless"), (quality_rules.bullet_points, "- a\n- b"), (quality_rules.monotonous, "ab" * 500)])
def test_each_quality_rule_rejects_its_case_only(rule, text):
    assert rule(pa.array([text, "A plain sentence.", None, "", text])).tolist() == [True, False, False, False, True]


def test_rules_that_reject_much_for_little_come_first(docs):
    def slow(batch):
        sum(range(300_000))
        return np.ones(len(batch), dtype=bool)

    rules = [quality_rules.Rule("never", lambda batch: np.zeros(len(batch), dtype=bool)), quality_rules.Rule("slow", slow),
             quality_rules.Rule("quick", lambda batch: np.ones(len(batch), dtype=bool))]
    assert [rule.name for rule in quality_rules.ordered_rules(docs, rules)] == ["quick", "slow", "never"]


def _ranking(texts, items, k):
    docs = [collections.Counter(TERM.findall((t or "").translate(FOLD))) for t in texts]
    total, held = sum(sum(d.values()) for d in docs), sum(map(bool, docs))
    df = collections.Counter(t for d in docs for t in d)
    out = {}
    for item, text in items:
        terms = {t: math.floor(1000 * math.log((2 * held + 2) / (2 * df[t] + 1))) for t in TERM.findall((text or "").translate(FOLD)) if df[t]}
        scores = []
        for i, d in enumerate(docs):
            length = 10 + 90 * sum(d.values()) * held // total if total else 0
            score = sum(w * (10 ** 9 * d[t] // (1000 * d[t] + 8 * length)) for t, w in terms.items() if d[t])
            if score:
                scores.append((-score, i))
        out |= {(item, n + 1): (i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("k, at_once", [(10, 500_000), (3, 20), (25, 500_000)])
def test_search_matches_brute_force(spark, docs, texts, tmp_path, k, at_once):
    rng = random.Random(3)
    items = [(i, _prose(rng, 12)) for i in range(12)] + [(20, texts[30]), (21, ""), (22, None), (23, "absent"), (24, "LOOP loop!"), (25, "één")]
    lexical.build_index(docs, f"{tmp_path}/index")
    found = lexical.search(f"{tmp_path}/index", spark.createDataFrame(items, "item_id long, text string"), k, at_once=at_once)
    assert {(r["item"], r["rank"]): (r.doc, r.score) for r in found.collect()} == _ranking(texts, items, k)


def test_search_with_a_floor_skips_blocks_but_no_result():
    rng = random.Random(7)
    texts = [_prose(rng, rng.randrange(5, 60), 40) for _ in range(3000)]
    size = lexical.CorpusSize(len(texts), sum(len(t.split()) for t in texts))
    shard = lexical.Shard(pa.Table.from_batches([lexical._shard_rows(0, pa.array(texts), pa.array(range(3000)), size)]))
    terms = words_of(pa.array(["w0 w1 w5 w39"])).hash.view(np.int64)
    weights = np.array([3, 40, 500, 4000])
    ids, scores = shard.search(terms, weights, 0)
    shard.read_lists.clear()
    floor = int(np.sort(scores)[-10])
    best, best_scores = shard.search(terms, weights, floor)
    assert dict(zip(best, best_scores)) == {i: s for i, s in zip(ids, scores) if s >= floor}
    assert len(shard.read_lists) < len(terms)


def _runs(words, least):
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            if words[i] != words[i + p]:
                i += 1
                continue
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, 3 * p):
                found.setdefault((i, j + p), p)
            i = j
    return sorted((i, j - i, p) for (i, j), p in found.items())


def test_periodic_runs_match_brute_force():
    rng = random.Random(1)
    for trial in range(150):
        texts = []
        for _ in range(rng.randrange(1, 5)):
            words = []
            while len(words) < rng.randrange(1, 150):
                unit = [rng.choice("abc") if rng.random() < 0.7 else f"w{rng.randrange(50)}" for _ in range(rng.randrange(1, 9))]
                words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 60)]
            texts.append(words)
        least = rng.choice([24, 12, 6])
        words = words_of(pa.array([" ".join(t) for t in texts]))
        start, end, period = periodic.find_runs(words, least)
        want = [(s + int(words.first[i]), n, p) for i, t in enumerate(texts) for s, n, p in _runs(t, least)]
        assert list(zip(start, end - start, period)) == want


def test_runs_collapse_to_one_period(docs, texts):
    found = {r.row.doc_id: r for r in periodic.collapse_runs(docs).collect()}
    assert len(found) == len(texts) and found[0].row.runs == "x"
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = _runs(words, 24) if len(words) < 1000 else []
        gone = {j for s, n, p in runs for j in range(s + p, s + n)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert found[5].collapsed == "loop" and found[6].collapsed == "a b c d"


def test_empty_tables_give_no_rows(spark, none, tmp_path):
    assert quality_rules.judge_quality(none).count() == 0
    assert periodic.collapse_runs(none).count() == 0
    lexical.build_index(none, f"{tmp_path}/index")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search(f"{tmp_path}/index", items).count() == 0
    assert lexical.search(f"{tmp_path}/index", items.limit(0)).count() == 0
