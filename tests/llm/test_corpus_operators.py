"""Corpus operators on small made-up rows, against brute force where there is no closed form.

All texts, names and numbers below are invented for the tests.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import (
    disclosure, fingerprints, languages, neighbours, packing, repeats, segmentation, sharding, similar, toxicity)

SCHEMA = "doc_id long, text string, source string, lang string, toxic string, row string, shard int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng, n, words=300):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Near copies, exact copies, empty, NULL and long texts, a hot source, and columns with clashing names."""
    rng = random.Random(5)
    base, shared = _prose(rng, 120), _prose(rng, 60, 10_000)
    texts = [base, base, " ".join(base.split()[:-2]), base.upper(), base + " tail", "", None, "  \t\n", "one", "One", "a b c",
             shared, f"{_prose(rng, 50)} {shared}", f"{shared} {_prose(rng, 50)}", "loop " * 90, _prose(rng, 3000)]
    texts += [_prose(rng, rng.randrange(1, 200), 5000) for _ in range(40)]
    return [(i, t, None if i == 3 else "hot" if i % 3 else f"s{i % 5}", "xx", "x", "y", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text, n):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_similar_documents_match_brute_force(docs, rows, n, percent):
    sets = {r[0]: _shingles(r[1], n) for r in rows}
    linked = {i: {j for j, b in sets.items() if i != j and a and 100 * len(a & b) >= percent * len(a | b)}
              for i, a in sets.items()}

    def reach(i):
        seen, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar.similar_documents(docs, n, percent).collect()}
    assert found == {i: (len(s), reach(i), len(linked[i])) for i, s in sets.items()}
    kept = similar.keep_one_of_each(docs, n, percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({reach(i) for i in sets})


def test_links_are_counted_once_in_clusters_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_GRAMS", 500)
    base = _prose(random.Random(8), 120)
    copies = spark.createDataFrame([(i, f"{base} tail{i}") for i in range(16)], "doc_id long, text string")
    found = similar.similar_documents(copies, 4, 85).collect()
    assert {(r.component_id, r.n_links) for r in found} == {(0, 15)} and len(found) == 16


def test_sketches_split_chained_documents_and_keep_similar_ones_together(monkeypatch, spark):
    chance = random.Random(3)
    grams = [sorted(chance.sample(range(3000), chance.randint(60, 400))) for _ in range(300)]
    grams += [sorted(set(g[:-2]) | {5000 + i}) for i, g in enumerate(grams[:100])]
    first = np.cumsum([0] + [len(g) for g in grams])
    sketches = similar.set_sketches(np.concatenate(grams).astype(np.uint64), first).to_pylist()
    sets = pd.DataFrame({"cluster": 1, "digest": range(400), "size": np.diff(first), "sketch": sketches, "side": 0})
    for given in (sets, sets.assign(side=np.where(sets["digest"] < 300, 1, 2))):
        label = {i: i for i in range(400)}
        for a, b in similar.link_sketches(given, 85).itertuples(index=False):
            old, new = label[a], label[b]
            label = {i: new if x == old else x for i, x in label.items()}
        assert all(label[i] == label[300 + i] for i in range(100))
        assert len(set(label.values())) >= 295
    # Unrelated documents that one cluster chains are never compared by their texts.
    monkeypatch.setattr(similar, "BLOCK_SKETCHES", 50)
    members = spark.createDataFrame(sets.drop(columns=["side", "cluster"]).assign(node=sets["digest"], component=1))
    close = similar._close_sets(members, 85).select("a").distinct().count()
    assert 100 <= close <= 210


def test_index_of_similar_sets_takes_about_the_room_of_the_texts(spark, monkeypatch):
    rng = random.Random(11)
    texts = [_prose(rng, 310, 100_000) for _ in range(1000)]
    folders = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    held = lambda: sum(os.path.getsize(os.path.join(at, f)) for d in folders for at, _, files in os.walk(d)
                       for f in files if f.startswith("shuffle"))
    written, room = similar._written, []

    def measured(df, job):
        before = held()
        result = written(df, job)
        room.append(held() - before)
        return result

    monkeypatch.setattr(similar, "_written", measured)
    monkeypatch.setattr(similar, "CLEAN_UP", "strata.test.unused")  # keeps shuffle files, to be measured
    similar.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert 0 < max(room) < 1.5 * sum(map(len, texts))


def test_repeated_passages_match_brute_force(docs, rows):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    seen = collections.Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = {r.row.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert len(found) == len(rows)
    for key, own in words.items():
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (found[key].n_words, found[key].n_removed, found[key].kept) == (len(own), len(gone), kept)
    cut = {r.doc_id: r.text for r in repeats.cut_repeats(docs).collect()}
    assert cut[6] is None and cut[15] == rows[15][1] and cut[14] == ""


def test_shards_are_even_in_rows_and_sources(docs, rows, none, tmp_path):
    found = sharding.assign_shards(docs, 7).collect()
    by_shard = collections.defaultdict(list)
    for r in found:
        by_shard[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert {len(slots) for slots in by_shard.values()} == {len(rows) // 7}
    source = {r[0]: r[2] for r in rows}
    hot = [sum(source[r.doc_id] == "hot" for r in found if r.shard == s) for s in range(7)]
    assert max(hot) - min(hot) <= 2
    assert sharding.assign_shards(none, 7).count() == 0
    sharding.write_shards(docs, f"{tmp_path}/shards", 7)
    written = docs.sparkSession.read.parquet(f"{tmp_path}/shards")
    assert {(r.doc_id, r.shard, r.slot) for r in written.collect()} == {(r.doc_id, r.shard, r.slot) for r in found}


def test_packing_holds_every_byte_once(docs, rows):
    found = packing.pack_documents(docs, packing.byte_tokens(), (64, 256, 1024)).collect()
    lengths, bins = collections.Counter(), collections.defaultdict(list)
    for r in found:
        lengths[r.doc_id] += r.piece_length
        bins[r.sequence_id, r.sequence_length].append((r.sequence_offset, r.piece_length))
    assert lengths == {r[0]: len((r[1] or "").encode()) + 1 for r in rows}
    for (_, capacity), parts in bins.items():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        used = sum(parts[-1])
        assert used <= capacity and capacity == min(c for c in (64, 256, 1024) if c >= used)


def test_identifiers_match_plain_patterns(spark):
    texts = ["mail a.b@x.example.org_c@y.example.net, +1 (555) 010-9999 end", "é 10.0.0.256 10.0.0.25 1.2.3.4.5.6.7.8",
             "card 4111 1111 1111 1111 and 4111 1111 1111 1112", "a@b@c.example " + "9" * 5000, None, "", "1 " * 4000]
    found = disclosure.find_disclosures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.row.doc_id: [(s.kind, s.value) for s in r.spans] for r in found}
    assert spans == {
        0: [("email", "a.b@x.example.org"), ("email", "_c@y.example.net"), ("phone", "+1 (555) 010-9999")],
        1: [("ip", "10.0.0.25"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
        2: [("card", "4111 1111 1111 1111")], 3: [("email", "b@c.example")], 4: [], 5: [], 6: []}


def test_words_that_disclose_an_identifier_are_removed(spark):
    rng = random.Random(2)
    rows = [(i, f"{_prose(rng, 9)} Quillamor {_prose(rng, 3)} q@mail.example {_prose(rng, 9)}") for i in range(8)]
    rows += [(i, f"Today {_prose(rng, 20)}") for i in range(8, 60)] + [(60, None)]
    clean = {r.doc_id: r.text for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Quillamor" not in clean[i] and "[EMAIL]" in clean[i] for i in range(8))
    assert all(clean[i] == t for i, t in rows[8:])


def test_rare_identifiers_are_judged_together_and_by_all_terms(spark):
    rng = random.Random(4)
    # Made-up people: one whose address, phone and card each occur once or twice, and lower-case and unspaced names.
    held = ["z@mail.example", "z@mail.example, +1 555 010 7788", "+1 555 010 7788, 4111 1111 1111 1111", "4111 1111 1111 1111"]
    rows = [(i, f"quillamor {_prose(rng, 60, 3000)} {value} {_prose(rng, 9, 3000)} 山田太郎。") for i, value in enumerate(held)]
    rows += [(i, f"{_prose(rng, 60, 3000)} u{i}@mail.example") for i in range(4, 8)]
    rows += [(i, _prose(rng, 60, 3000)) for i in range(8, 200)] + [(200, "Seen: Quillamor, 山田 and others")]
    clean = {r.doc_id: r.text for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(name in clean[i].lower() for i in (*range(4), 200) for name in ("quillamor", "山田"))
    assert all(clean[i] == t for i, t in rows[8:-1]) and clean[200].startswith("Seen: ")


def test_severity_and_languages_on_held_out_rows(spark, sf01, docs, none):
    corpus, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_severity(corpus, labels)
    assert (np.diff(model.thresholds) > 0).all()
    scored = toxicity.score_severity(corpus, model).join(labels.withColumnRenamed("toxic", "label"), "doc_id")
    assert scored.where("label = 0 and toxic").count() == 0
    assert toxicity.score_severity(docs, model).count() == docs.count()
    assert toxicity.drop_toxic(none, model).columns == none.columns
    found = languages.document_languages(spark, sf01).join(corpus.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    odd = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, languages.fit_languages(corpus)).collect()}
    assert odd[5] == odd[6] == odd[7] == "und" != odd[8]


def test_segmentations_are_distinct_and_decode_exactly(docs, rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    samples = segmentation.sample_segmentations(docs, model, 3)
    found = segmentation.decode_segmentations(samples, model).collect()
    for key, text, *_ in rows:
        own = [r for r in found if r.doc_id == key]
        assert own and len({tuple(r.ids) for r in own}) == len(own)
        assert {r.decoded for r in own} == {text or ""}


def test_segmentations_decode_as_a_table(spark, tmp_path, docs, rows):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = segmentation.document_segmentations(spark, str(tmp_path)).collect()
    digests = {r[0]: hashlib.sha256((r[1] or "").encode()).hexdigest() for r in rows}
    assert {(r.doc_id, r.decoded_sha256) for r in found} == set(digests.items())


def test_drawing_without_replacement():
    p = {(a, b): x * y for a, x in enumerate((0.6, 0.3, 0.1)) for b, y in enumerate((0.7, 0.3))}
    lattice = segmentation.Lattice(np.array([0, 3, 5]), np.log([0.6, 0.3, 0.1, 0.7, 0.3]), np.full(5, -1))
    draws = segmentation.sample_paths(lattice, [np.array([0, 1])] * 8000, 2, [7919 * i for i in range(8000)])
    first = collections.Counter(tuple((d[0].options - [0, 3]).tolist()) for d in draws)
    assert all(abs(first[path] / len(draws) - own) < 0.03 for path, own in p.items())
    second = collections.Counter(tuple((d[1].options - [0, 3]).tolist()) for d in draws)
    for path, own in p.items():
        expected = sum(q * own / (1 - q) for other, q in p.items() if other != path)
        assert abs(second[path] / len(draws) - expected) < 0.03


def test_every_segmentation_of_a_word_can_be_drawn():
    segmenter = segmentation.Segmenter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def ways(text):
        if not text:
            return {(): 0.0}
        return {(piece[1], *rest): piece[0] + log_p for end in range(1, len(text) + 1)
                if (piece := segmenter.costs.get(text[:end])) for rest, log_p in ways(text[end:]).items()}

    weights = ways(" there")
    total = np.log(np.exp(list(weights.values())).sum())
    drawn = {tuple(ids.tolist()): log_p for ids, log_p, _ in segmenter.sample(["there"], 1000, [3])[0]}
    assert len(drawn) > 4 and drawn == pytest.approx({ids: log_p - total for ids, log_p in weights.items()})


def test_fingerprints_follow_the_next_document(spark, tmp_path, docs, rows):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    for i, (key, text, *_) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1.0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), max_sample=500).collect()
    hits = total = 0
    for i in range(0, 1500, 20):
        score = (x * x[i]).sum(axis=1)
        score[i] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:20]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == i)
        assert [rank for rank, _ in own] == list(range(1, 21))
        hits, total = hits + len({v for _, v in own} & set(best.tolist())), total + 20
    assert hits >= 0.9 * total


def test_empty_tables(none):
    assert similar.similar_documents(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert disclosure.sanitise(none).count() == 0
    assert packing.pack_documents(none, packing.byte_tokens()).count() == 0
    assert fingerprints.spot_signatures(pa.array([], pa.string()))[1].tolist() == [0]
