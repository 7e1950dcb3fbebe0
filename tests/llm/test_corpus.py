"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash

from trendlens.llm import (
    contamination, language, licenses, mixing, pii, quality, simhash, suffix_tree, tokens, warc, wavelet,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp long, position string"


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, nulls, empty and long texts, repeated rows, and columns named like the library's own."""
    texts = [_text(i, 40) for i in range(12)]
    texts += [texts[0], texts[1] + " end", None, "", " \n\t ", "One", _text(99, 9000), "é ß 中文 " * 6, texts[2].upper()]
    made = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), 5, "x") for i, t in enumerate(texts)]
    return [*made, made[3], (None, _text(5, 30), None, "s1", 0, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))).split()


def test_quality_counts_repeated_windows_and_lines(spark, none):
    text = "a b c d e\nx\na b c d e\nx\n"
    row = quality.ledger(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.measured.n_words, row.measured.n_dup_lines, row.measured.n_repeat_words) == (12, 2, 12)
    assert row.failed & 2 and quality.keep_good(none).count() == 0


def test_ablation_counts_what_only_one_rule_rejects(docs):
    found = {r.rule: r for r in quality.ablation(quality.ledger(docs)).collect()}
    bits = [r.failed for r in quality.ledger(docs).collect()]
    assert found["few_words"].only_this == sum(b == 1 for b in bits) > 0


def test_a_written_ledger_serves_policies_without_the_texts(docs):
    entries = quality.written_ledger(docs)
    assert "ArrowEvalPython" not in quality.ablation(entries)._jdf.queryExecution().toString()
    assert Counter(map(str, entries.collect())) == Counter(map(str, quality.ledger(docs).collect()))


def test_near_duplicates_equal_all_pairs(docs, rows, none, monkeypatch):
    def fingerprint(text):
        w = _words(text)
        h = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    wanted = Counter((r[0], least[g]) for r, g in zip(rows, group))
    for members in (64, 1):  # compared in pairs, and through common neighbours
        monkeypatch.setattr(simhash, "PAIRED_MEMBERS", members)
        assert Counter((r.doc_id, r.component_id) for r in simhash.duplicate_groups(docs).collect()) == wanted
    kept = simhash.keep_one_of_each(docs)
    assert kept.count() == len(set(group)) and kept.columns == docs.columns
    assert simhash.keep_one_of_each(none).count() == 0


@pytest.mark.parametrize("paired", [64, 1])
def test_links_join_what_lies_within_two_bits(spark, paired, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRED_MEMBERS", paired)
    rng = random.Random(paired)
    prints = {rng.getrandbits(62) for _ in range(20)}
    prints |= {p ^ 1 << rng.randrange(62) ^ 1 << rng.randrange(62) for p in prints for _ in range(6)}
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    assert all((r.src ^ r.dst).bit_count() <= 2 for r in links)

    def groups(pairs):
        of = {p: p for p in prints}
        for _ in range(12):
            for a, b in pairs:
                of[a] = of[b] = min(of[a], of[b])
        return of

    assert groups(links) == groups([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2])


def test_mix_meets_targets_and_never_repeats_too_often(docs, none):
    found = mixing.mix_shares(docs).collect()
    assert len(found) == docs.count() and all(r.taken <= 2 * r["size"] for r in found)
    assert abs(sum(r.taken for r in found) - 1.5 * sum(r["size"] for r in found)) < 5
    mixed = mixing.mixed_documents(docs)
    assert sum(len(_words(r.text)) for r in mixed.collect()) == sum(r.taken for r in found)
    assert mixed.columns == docs.columns and mixing.mix_shares(none).count() == mixing.mixed_documents(none).count() == 0


def test_blocks_of_the_mix_hold_their_sources_words(docs, rows, none, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 2000)
    blocks = mixing.mixed_blocks(docs).collect()
    assert all(len(b.text.split(" ")) == b.words <= mixing.BLOCK_WORDS for b in blocks) and len({b.shard for b in blocks}) > 3
    targets = {r.source: r for r in mixing.source_targets(docs.select("source", mixing.word_count("text").alias("size"))).collect()}
    for source, row in targets.items():
        own = [b for b in blocks if b.source == source]
        assert sum(b.words for b in own) == int(row.target + 1e-6)
        everything = Counter(w for r in rows if r[3] == source for w in (r[1] or "").split())
        first = Counter(w for b in own if b["pass"] == 0 for w in b.text.split(" "))
        assert first == everything if row.target >= row.source_size else first <= everything
    shares = mixing.mix_shares(docs).collect()
    assert sum(r.taken for r in shares) == sum(b.words for b in blocks) and max(r.n_shards for r in shares) > 3
    assert mixing.mixed_blocks(none).count() == 0


def test_benchmark_items_are_found_in_any_case(spark, none):
    items = spark.createDataFrame([(7, _text(1, 30)), (8, None), (9, "two words"), (None, "")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, _text(2, 50) + " " + _text(1, 30).upper() + "!"), (2, _text(3, 90)), (3, None), (4, "Two, words")],
        "doc_id long, text string",
    )
    assert {(r.doc_id, r.item_id, r.similarity) for r in contamination.contaminated(docs, items).collect()} == {(1, 7, 1.0), (4, 9, 1.0)}
    assert {r.doc_id for r in contamination.without_benchmark(docs, items).collect()} == {2, 3}
    assert contamination.contaminated(none, items).count() == 0 and contamination.without_benchmark(docs, items.limit(0)).count() == 4


def test_every_item_with_one_word_changed_is_found(spark):
    texts = [_text(i, 50).split() for i in range(1000)]
    changed = [(i, " ".join([*_text(5000 + i, 9).split(), *t[:25], "changed", *t[26:]])) for i, t in enumerate(texts)]
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "item_id long, text string")
    found = contamination.contaminated(spark.createDataFrame(changed, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, round(r.similarity, 6)) for r in found) == [
        (i, i, 9, round(41 / 51, 6)) for i in range(1000)
    ]


def test_benchmark_matches_equal_all_windows(spark):
    rng = random.Random(4)
    items = [(i, _text(i, n)) for i, n in enumerate([1, 3, 5, 12, 20, 20, 45, 45, 60])]
    items += [(None, items[5][1]), (20, None), (21, " .. "), (22, "la " * 30)]
    texts = [None, "", "la " * 200, items[6][1], items[6][1].rsplit(" ", 4)[0]]
    for i in range(120):
        words = [w for item in rng.sample(items[:9], 2) for w in [*_text(100 + i, 5).split(), *item[1].split()]]
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))

    def shingles(words):
        size = min(5, len(words))
        return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))

    wanted = {}
    for doc, text in enumerate(texts):
        words = (text or "").split()
        for item, passage in items:
            of = (passage or "").replace(".", " ").split()
            size, own = min(len(of), len(words)), shingles(of) if of else None
            for at in range(len(words) - size + 1) if size and min(size, 5) == min(len(of), 5) else ():
                found = shingles(words[at : at + size])
                alike = (found & own).total() / (found | own).total()
                if alike >= 0.8 and alike > wanted.get((doc, item), (0,))[0]:
                    wanted[doc, item] = alike, at, size
    docs = spark.createDataFrame(
        [(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id long, similarity string"
    )
    passages = spark.createDataFrame([*items, items[3]], "item_id long, text string")
    found = {(r.doc_id, r.item_id): tuple(r[2:]) for r in contamination.contaminated(docs, passages).collect()}
    assert found == wanted and len(found) > 150
    assert contamination.without_benchmark(docs, passages).columns == docs.columns


def test_archive_gives_back_every_record(spark, scratch):
    page = "<p>" + "é" * 600
    pages = [(1, "u", page), (2, "u", page), (2, "u", page), (3, None, None), (4, "v", "short"), (5, "v", "short"), (None, "w", page)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch + "/a")
    records = warc.read_records(spark, scratch + "/a")
    found = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.described(records).collect())
    assert found == Counter([
        (1, 1203, "revisit", 2), (2, 1203, "response", None), (2, 1203, "response", None), (None, 1203, "revisit", 2),
        (3, 0, "response", None), (4, 5, "response", None), (5, 5, "response", None),
    ])
    assert spark.read.parquet(scratch + "/a/payloads").count() == 3


def test_wavelet_matrix_access_rank_and_select():
    ids = np.random.default_rng(0).integers(0, 40, 1700)
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.of(ids, 16).to_bytes())
    places = np.flatnonzero(ids == 7)
    assert (matrix.ids() == ids).all() and [matrix.access(i) for i in range(0, 1700, 97)] == ids[::97].tolist()
    assert matrix.count(7, 100, 900) == ((places >= 100) & (places < 900)).sum()
    assert [matrix.select(7, n) for n in range(len(places))] == places.tolist()


def test_token_files_hold_the_tokenizers_ids(docs, rows, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    at, wanted = 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        wanted.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert Counter(map(tuple, tokens.token_shards(docs).collect())) == Counter(wanted)
    assert tokens.token_shards(none).count() == 0


def test_token_ids_of_texts_that_mix_white_space():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, rng = Tokenizer.from_str(definition), random.Random(4)
    texts = ["a\tb  c", "a\u00a0b c ", " a\tb", "a\tb\n\nc", "a\t \tb", "", " "]
    texts += ["".join(rng.choices("ab1. \n\t\r\u00a0\u2003", k=rng.randint(1, 12))) for _ in range(3000)]
    ids, lengths = tokens.Encoder(definition).encode(texts)
    found = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    assert found == [[*tokenizer.encode(t, add_special_tokens=False).ids, tokens.END_ID] for t in texts]


def _encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY), encoding="utf-8") as file:
        return tokens.Encoder(file.read())


def test_token_ids_of_texts_that_mix_letters_marks_and_wide_spaces(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 2000)  # so that words are forgotten in between
    encoder, rng = _encoder(), random.Random(5)
    pieces = [*"abst1.,-'\"é—’\u3000\u00a0\u0085\x1c中٣\u0301 \n ", "'s", "'ll", " the", "<|endoftext|>", " <|endoftext|> "]
    for _ in range(8):
        texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(1000)]
        ids, lengths = encoder.encode(texts)
        found = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
        assert found == [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, tokens.END_ID] for t in texts]


def test_known_words_are_not_encoded_again_for_the_marks_after_them(monkeypatch):
    encoder, given = _encoder(), []

    class Listening:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    plain, encoder.tokenizer = encoder.tokenizer, Listening()
    encoder.encode(["so one two three four"])
    given.clear()
    encoder.encode(["so one, two; three: four."])
    assert sorted("".join(given)) == sorted(",;:.")
    # Words in use stay known when others are forgotten, whenever they were first met.
    monkeypatch.setattr(tokens, "REMEMBERED", 20)
    encoder.encode(["so " + " ".join(f"x{i}y" for i in range(30)) + " late"])
    monkeypatch.setattr(tokens, "REMEMBERED", 1000)
    encoder.encode(["so late"])
    monkeypatch.setattr(tokens, "REMEMBERED", 20)
    given.clear()
    encoder.encode(["so late"])
    assert not "".join(given)


def test_rules_and_tagger_for_personal_data(spark, none):
    # Addresses and numbers are made up.
    text = "é ann@mail.example.com or 10.0.0.1, 4111 1111 1111 1111; +1 (555) 555-0100, 999.1.1.1 a@b"
    plain = [f"The {_text(i, 9)} of {1900 + i} had {i} parts and {_text(i + 50, 9)}" for i in range(40)]
    late = "please call me soon on the usual office number (555) 555-0100 and ask"
    texts = [text, None, "", late, late, *plain]
    docs = spark.createDataFrame([(i if i else None, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, found int, start int")
    found = {r.doc_id: r.f for r in docs.select("doc_id", pii.finder(docs).alias("f")).collect()}
    assert [s.kind for s in found[None] if s.by_rule] == ["email", "ip", "card", "phone"]
    assert found[1] == found[2] == [] and not any(s.by_rule for s in found[3])
    # The number begins 47 characters into the text, so it runs past the end of the first window's middle.
    assert [(s.kind, late[s.start : s.end]) for s in found[3]] == [("phone", "(555) 555-0100")] and found[4] == found[3]
    assert sum(bool(found[i + 5]) for i in range(40)) <= 2
    assert none.select(pii.finder(none)).count() == 0


def test_rules_for_personal_data_equal_plain_patterns():
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]

    def right(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        if kind == 2:
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return all(int(p) <= 255 for p in match.split(".")) if kind == 1 else 9 <= len(digits) <= 15

    rng = random.Random(8)
    for _ in range(20000):
        text = "".join(rng.choices("0123456789.-+@ (a", weights=[3] * 10 + [9, 4, 3, 3, 4, 1, 4], k=rng.randint(1, 60)))
        wanted = sorted(
            (m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text)
            if k == 0 or right(k, m[0])
        )
        assert pii.rule_spans(text) == wanted, text


def test_license_notice_with_words_changed(spark):
    docs = spark.createDataFrame(
        [(1, "É x. Licensed under the Apache license - version 2.0!"), (2, None), (3, "licensed under the bridge")], "doc_id long, text string"
    )
    found = {r.doc_id: r.n for r in docs.select("doc_id", licenses.notices(spark).alias("n")).collect()}
    assert [(n.license, n.coverage, n.start) for n in found[1]] == [("Apache-2.0", 1.0, 5)] and not found[2] and not found[3]


def test_related_licenses_get_their_own_names(spark, none):
    wanted = {
        "code licensed under the GNU General Public License, version 2 only": ["GPL-2.0"],
        "It is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Licensed under CC BY 3.0": ["CC-BY-3.0"], "photo licensed under CC BY-NC-SA 2.5, 2009": ["CC-BY-NC-SA-2.5"],
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"], "SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
        "Licensed under CC BY 7.0": [], "licensed under the Apache License": [], "": [],
    }
    docs = spark.createDataFrame([(1, t, "x", 5) for t in [*wanted, *wanted]], "doc_id long, text string, license string, start int")
    found = docs.select("text", licenses.notices(spark).alias("n")).collect()
    assert len(found) == 2 * len(wanted) and all([n.license for n in r.n] == wanted[r.text] for r in found)
    assert none.select(licenses.notices(spark)).count() == 0


def test_alignment_in_a_band_equals_the_whole_table():
    rng = np.random.default_rng(3)
    for _ in range(500):
        template, words = rng.integers(0, 6, rng.integers(1, 8)), rng.integers(0, 6, rng.integers(0, 9))
        table = np.zeros((len(template) + 1, len(words) + 1), int)
        for i, a in enumerate(template):
            for j, b in enumerate(words):
                table[i + 1, j + 1] = max(table[i, j + 1], table[i + 1, j], table[i, j] + (a == b))
        assert licenses.aligned(template, words, 0)[0] == table[-1, -1]


@pytest.mark.parametrize("bits", [21, 3])
def test_word_scores_equal_the_formula(docs, rows, none, bits, monkeypatch):
    monkeypatch.setattr(suffix_tree, "TABLE_BITS", bits)
    from pyspark.sql import functions as F

    found = suffix_tree.scored(docs, F.lit(True)).collect()
    counts = Counter(w for r in rows for w in [*_words(r[1]), None])
    total = sum(counts.values()) + len(counts) + 1
    wanted = sorted(round(sum(log10((counts[w] + 1) / total) for w in [*_words(r[1]), None]), 4) for r in rows)
    assert sorted(round(r.base_score, 4) for r in found) == pytest.approx(wanted, abs=1e-3)
    assert all(r.score < 0 for r in found) and suffix_tree.scored(none, F.lit(True)).count() == 0


def test_scores_do_not_depend_on_which_words_are_in_the_table(docs, monkeypatch):
    from pyspark.sql import functions as F

    found = []
    for bits in (21, 3):
        monkeypatch.setattr(suffix_tree, "TABLE_BITS", bits)
        found.append(sorted(r.score for r in suffix_tree.scored(docs, F.lit(True)).collect()))
    assert found[0] == pytest.approx(found[1], rel=1e-9)


def test_languages_of_held_out_texts(spark, none):
    def text(language, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(("th er in on".split(), "eau oi ré le".split())[language], k=3)) for _ in range(30))

    rows = [(i, text(i % 2, i), "ab"[i % 2]) for i in range(60)]
    learned = language.predictor(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    test = spark.createDataFrame([*rows[40:], (98, "12 ½ !", "a"), (99, None, "b")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.p for r in test.select("doc_id", learned.alias("p")).collect()}
    assert all(found[i].lang == k and 0 <= found[i].score <= 1 for i, _, k in rows[40:])
    assert found[98].lang == found[99].lang == "und" and none.select(language.predictor(none)).count() == 0
