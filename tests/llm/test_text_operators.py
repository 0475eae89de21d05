"""Operators on texts against brute force, over small made-up documents."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from branchlens.llm import near_duplicates
from branchlens.llm.contamination import find_passages
from branchlens.llm.language_id import identify, learn_filters
from branchlens.llm.near_duplicates import near_duplicate_groups, one_of_each_group
from branchlens.llm.packing import cutting_patterns, pack_sequences
from branchlens.llm.repeated_text import COVER, PERIOD, remove_repeats, string_ranks, without_repeats
from branchlens.llm.token_files import pack, read_tokens, unpack, write_tokens
from branchlens.llm.tokens import WordEncoder
from branchlens.llm.toxicity import learn_examples, score_toxicity

SCHEMA = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def rows():
    """Random words with copies, edited copies, shared passages and odd rows."""
    r = random.Random(5)
    text = lambda n: " ".join("".join(r.choices("abcdeé", k=r.randint(1, 7))) for _ in range(n))
    base = [text(n) for n in (3, 8, 40, 120, 300, 2000)]
    out = [*base, base[3], base[4], None, "", " \n", "?!", base[2].upper()]
    for words in (b.split() for b in base[1:]):
        for share in (0.02, 0.05, 0.1, 0.3):
            out.append(" ".join(w if r.random() > share else "new" for w in words))
    out += [text(30) + base[3] + text(20), base[2] + base[2] + base[2]]
    return [(i, t, "kept") for i, t in enumerate(out)] + [(3, base[3], "kept"), (None, text(9), None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_tokens(tokenizer, text, end):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids + [end]


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    sets = []
    for key, text, _ in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((-1 if key is None else key, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    home = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        a, b = sets[i][1], sets[j][1]
        if a and 100 * len(a & b) >= 75 * len(a | b):
            home = [home[i] if h == home[j] else h for h in home]
    smallest = defaultdict(lambda: 10**9)
    for (key, _), h in zip(sets, home):
        smallest[h] = min(smallest[h], key)
    want = sorted((key, len(s), smallest[h]) for (key, s), h in zip(sets, home))
    found = near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == want
    assert one_of_each_group(docs).count() == len(set(home)) and one_of_each_group(docs).columns == docs.columns
    assert near_duplicate_groups(empty).count() == 0


def test_the_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER.tolist() for b in COVER.tolist()} == set(range(PERIOD))


def plain_repeats(rows):
    """What a scan that remembers every string of 100 bytes removes."""
    seen, want = set(), {}
    for key, text in sorted({(-1 if k is None else k, t or "") for k, t, *_ in rows}):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[key] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return want


def assert_repeats(docs, rows):
    want, found = plain_repeats(rows), remove_repeats(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == want[-1 if r["doc_id"] is None else r["doc_id"]]


def test_repeats_equal_a_scan_of_all_strings(docs, rows, empty):
    assert_repeats(docs, rows)
    assert without_repeats(docs).columns == docs.columns
    assert remove_repeats(empty).count() == 0


def test_memory_for_indexing_does_not_grow_with_the_batch(monkeypatch):
    monkeypatch.setattr(near_duplicates, "INDEXED_BYTES", 1 << 16)
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 1 << 12)
    r = random.Random(3)
    texts = [" ".join(str(r.randrange(10**6)) for _ in range(200)) for _ in range(2000)]

    def most(n):
        batch = pa.RecordBatch.from_pydict({"text": texts[:n]})
        tracemalloc.start()
        found = sum(len(block) for block in near_duplicates.signature_blocks(iter([batch]), np.zeros(0, np.uint64), 4))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found
        return peak

    assert most(2000) < 1.5 * most(500)


@pytest.mark.parametrize("parts", [1, 3])
def test_near_copies_with_swapped_digits_keep_what_differs(spark, parts):
    # Made-up invoices and log lines that differ in a few digits only.
    invoice = "Invoice {} of the made-up company, due within thirty days. Please quote the number {} when you pay, and keep this letter with your records for ten years."
    rows = [(i, invoice.format(n, n)) for i, n in enumerate((1021, 1201, 1012, 2101, 1021))]
    log = "".join(f"{i:07d} ok\n" for i in range(8000))
    rows += [(10, log), (11, "x" + log), (12, log[:70_000] + "!" + log[5:50])]
    assert_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts, "doc_id"), rows)


def test_ranks_follow_byte_order():
    data = np.frombuffer(random.Random(2).randbytes(60) * 20 + b"ab" * 200, np.uint8) % 3
    for size in (3, 8, 17, 100):
        at = np.arange(0, len(data) - size, 2)
        strings = [data[i : i + size].tobytes() for i in at]
        places = {s: n for n, s in enumerate(sorted(set(strings)))}
        assert string_ranks(data, at, size).tolist() == [places[s] for s in strings]


def test_ranks_tell_near_copies_from_copies():
    r = random.Random(5)
    passage = r.randbytes(400)
    # Made-up copies of one passage, some with one changed byte.
    copies = [bytearray(passage) for _ in range(30)]
    for copy in copies[::3]:
        copy[r.randrange(400)] ^= 1
    data = np.frombuffer(b"".join(copies), np.uint8)
    at = (np.arange(30)[:, None] * 400 + np.arange(301)).ravel()
    strings = [data[i : i + 100].tobytes() for i in at]
    places = {s: n for n, s in enumerate(sorted(set(strings)))}
    assert string_ranks(data, at, 100).tolist() == [places[s] for s in strings]


def test_ranking_a_few_strings_does_not_rank_the_bytes_around_them():
    data = np.frombuffer(random.Random(4).randbytes(1 << 20), np.uint8)
    tracemalloc.start()
    ranks = string_ranks(data, np.arange(0, 1 << 19, 1 << 10), 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(ranks.tolist())) == 512 and peak < 2 * len(data)


def test_passages_equal_a_scan_of_all_windows(spark, docs, rows, empty):
    items = [(1, " ".join(rows[3][1].split()[20:50])), (2, rows[0][1]), (2, rows[0][1]), (10, None), (11, "..."), (12, " ".join(rows[4][1].split()[:13]))]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for key, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12)) if w else ():
            windows[tuple(w[i : i + 13])].add(str(key))
    want = []
    for key, text, _ in rows:
        w, hit, names = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    names |= ids
        want.append((str(key), len(w), len(hit), sorted(names)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(docs, benchmark)
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in found.collect()) == sorted(want)
    assert find_passages(empty, benchmark).count() == 0
    assert find_passages(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


@pytest.mark.parametrize("ids", [[], [7], [5] * 300, list(range(1000)), [0, 2**32 - 1] * 100, [3] * 127 + [49407]])
def test_packed_blocks_give_back_their_ids(ids):
    ids = np.array(ids, dtype=np.uint32)
    assert (unpack(pack(ids), len(ids)) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, docs, rows, empty, tokenizer, out_dir):
    write_tokens(docs, f"{out_dir}/tokens", tokenizer)
    found = sorted(read_tokens(spark, f"{out_dir}/tokens").collect(), key=lambda r: r["start"])
    at = 0
    for r in found:
        assert r["start"] == at and len(r["ids"]) == 4 * r["n_tokens"]
        at += r["n_tokens"]
    order = lambda key: -1 if key is None else key
    assert [order(r["doc_id"]) for r in found] == sorted(order(k) for k, *_ in rows)
    want = sorted((order(k), plain_tokens(tokenizer, t, 1)) for k, t, _ in rows)
    assert sorted((order(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == want
    write_tokens(empty, f"{out_dir}/none", tokenizer)
    assert read_tokens(spark, f"{out_dir}/none").count() == 0


def test_sequences_hold_every_token_once(docs, rows, empty, tokenizer):
    found = pack_sequences(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer, room=512).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in found:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        by_doc[r["doc_id"]].append((r["start"], r["length"], r["ids_crc32"]))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    texts = {k: t for k, t, _ in rows if k is not None}
    assert by_doc.keys() == texts.keys()
    for key, parts in by_doc.items():
        ids = np.array(plain_tokens(tokenizer, texts[key], 2), "<u4")
        assert sum(n for _, n, _ in parts) == len(ids)
        assert all(zlib.crc32(ids[a : a + n].tobytes()) == c for a, n, c in parts)
    assert pack_sequences(empty, tokenizer).count() == 0


def test_short_documents_leave_little_padding(spark, tokenizer):
    rows = [(i, " ".join(["word"] * (i % 12))) for i in range(6000)]
    found = pack_sequences(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), tokenizer)
    total = found.agg({"length": "sum", "sequence_id": "max"}).first()
    tokens, sequences = total["sum(length)"], total["max(sequence_id)"] + 1
    assert len(rows) < tokens and sequences * 4096 < 1.1 * tokens + 4096


def test_a_word_is_remembered_once_whatever_mark_follows(tokenizer):
    encoder = WordEncoder(tokenizer)
    texts = ["Word word, word... word&&& (word) it's word-word.", "word", "!word", None]
    ids, _ = encoder.encode(pa.array(texts), 2)
    assert ids.tolist() == [i for t in texts for i in plain_tokens(tokenizer, t, 2)]
    assert [w for w in encoder.slots if w.startswith("word")] == ["word"]


def test_marks_before_a_stop_keep_their_ids(tokenizer):
    texts = ["CUMHURİYETİ. İstanbul, Diyarbakır.", "कक़, नि. कि", "café. cafe\u0301. naïve,", "", None]
    ids, bounds = WordEncoder(tokenizer).encode(pa.array(texts, pa.string()), 1)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [plain_tokens(tokenizer, t, 1) for t in texts]


def test_patterns_use_up_the_demand_with_little_waste():
    # Short rests are more frequent than long ones, so that full bins exist.
    demand = 3000 // np.arange(1, 65)
    patterns = cutting_patterns(demand)
    assert (sum(p * n for p, n in patterns) == demand).all()
    assert all(p @ np.arange(1, 65) <= 64 for p, _ in patterns)
    assert sum(n for _, n in patterns) * 64 <= 1.02 * (demand @ np.arange(1, 65)) + 64


def test_languages_are_told_apart(spark, empty):
    known = [("the house is in the garden " * 3, "en"), ("das Haus ist in dem Garten " * 3, "de"), (None, "en"), ("text", None)]
    filters = learn_filters(spark.createDataFrame(known, "text string, lang string"))
    texts = [(1, "The garden", "x"), (2, "Das Haus", "x"), (3, None, "x"), (4, "12 ?!", "x"), (5, "", "x")]
    found = {r["doc_id"]: r for r in identify(spark.createDataFrame(texts, SCHEMA), filters).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert identify(empty, learn_filters(spark.createDataFrame([], "text string, lang string"))).count() == 0


def test_rare_languages_and_texts_beside_copies_are_learned(spark):
    # Made-up texts: one in German, two in English of which one is copied, many in French.
    known = [("the house is in the hills", "en")] * 500 + [("a green garden near our village", "en"), ("das Haus ist in dem Garten", "de")]
    known += [(f"le livre {i} de la maison", "fr") for i in range(300)]
    filters = learn_filters(spark.createDataFrame(known, "text string, lang string"), limit=50)
    assert filters.languages == ["de", "en", "fr"]
    texts = [(1, "dem Garten", "x"), (2, "green garden", "x"), (3, "de la maison", "x")]
    found = {r["doc_id"]: r for r in identify(spark.createDataFrame(texts, SCHEMA), filters).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3)] == ["de", "en", "fr"] and all(r["score"] > 0.5 for r in found.values())


def test_toxic_texts_resemble_toxic_examples(spark, empty):
    r = random.Random(1)
    # Made-up texts; "grork" stands for an insult.
    text = lambda bad: " ".join([*r.choices(["sun", "rain", "tree", "hill", "road"], k=30), *["grork"] * bad])
    labelled = spark.createDataFrame([(i, text(2 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)], "doc_id long, text string, toxic int")
    examples = learn_examples(labelled)
    texts = [(1, text(3), "x"), (2, text(0), "x"), (3, None, "x"), (4, "", "x")]
    found = {r["doc_id"]: r for r in score_toxicity(spark.createDataFrame(texts, SCHEMA), examples).collect()}
    assert [found[i]["predicted"] for i in range(1, 5)] == [1, 0, 0, 0]
    assert found[1]["evidence"] and all(0 <= x["score"] <= 1 for x in found.values())
    assert score_toxicity(empty, learn_examples(labelled.limit(0))).count() == 0


def test_toxic_neighbours_equal_all_cosines(spark):
    r = random.Random(4)
    # Made-up words: a few in most texts, many in only one or two; "grork" stands for an insult.
    often, seldom = [f"w{i}" for i in range(12)], [f"rare{i:03}" for i in range(400)]
    text = lambda: [*r.choices(often, k=12), *r.choices(seldom, k=6)]
    examples = {i: (text() + ["grork"] * (i < 3), int(i < 60)) for i in range(300)}
    labelled = spark.createDataFrame([(i, " ".join(t), y) for i, (t, y) in examples.items()], "doc_id long, text string, toxic int")

    def counts(words):
        found = defaultdict(int)
        for w in words:
            found[w] += 1
            if len(w) > 6:
                found[w[:6], "stem"] += 1
        return found

    held = {i: counts(t) for i, (t, _) in examples.items()}
    weight = {}
    for term in set().union(*held.values()):
        toxic, clean = sum(term in held[i] for i in range(60)), sum(term in held[i] for i in range(60, 300))
        rate = (toxic + clean) / 300
        apart = abs(toxic / 60 - clean / 240) / np.sqrt(max(rate * (1 - rate), 1e-9) * (1 / 60 + 1 / 240))
        weight[term] = (np.log(301 / (1 + toxic + clean)) + 1) * (max(apart - 1, 0) + 0.1)

    def vector(found):
        v = {t: np.log1p(n) * weight[t] for t, n in found.items() if t in weight}
        size = np.sqrt(sum(x * x for x in v.values()))
        return {t: x / size for t, x in v.items()}

    vectors = {i: vector(c) for i, c in held.items()}
    asked = {i: text() + ["unseen"] + ["grork"] * (i == 0) for i in range(40)}
    asked |= {40: examples[7][0], 41: examples[7][0]}
    scored = score_toxicity(spark.createDataFrame([(i, " ".join(t)) for i, t in asked.items()], "doc_id long, text string"), learn_examples(labelled))
    for row in scored.collect():
        mine = vector(counts(asked[row["doc_id"]]))
        cosines = {i: sum(x * v.get(t, 0) for t, x in mine.items()) for i, v in vectors.items()}
        assert [e["cosine"] for e in row["evidence"]] == pytest.approx(sorted(cosines.values(), reverse=True)[:3], abs=1e-5)
        assert all(cosines[int(e["id"])] == pytest.approx(e["cosine"], abs=1e-5) for e in row["evidence"])
        if row["doc_id"] == 0:
            assert {int(e["id"]) for e in row["evidence"]} == {0, 1, 2}
