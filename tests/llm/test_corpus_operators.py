"""The corpus operators against plain Python versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import (
    best_fit_packing,
    fingerprints,
    line_dedup,
    ngram_join,
    piece_encoding,
    quality_classifier,
    quality_rules,
    sharding,
    toxicity,
    warc,
)
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.labelled import labelled_texts
from ledgerlake.llm.ranks import numbered

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, component string"  # a column named like an internal one


def invented(rng, words):
    return " ".join(rng.choice("the a of red blue green runs sees tree house river stone".split()) + rng.choice(["", "s", "ing", ","]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "One", "one two three", "a b c d e f g h", "a b c d e f g h i", "Ünï çödé 日本語 😀 x"]
    for _ in range(40):
        words = invented(rng, rng.randint(5, 200)).split()
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):  # near copies
            copy = list(words)
            for _ in range(rng.randint(0, 1 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["A shared line of text\nown " + str(i) + "\n a SHARED line of text \nshort" for i in range(6)]
    texts += [invented(rng, 9000), "x" * 50_000]
    return [(i * 3, t, None if i % 5 else "en", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_text_measures_equal_plain_counts(docs, rows):
    repeated = [(10_000, "one two three four five six seven eight nine " * 5, None, None)]
    frame = docs.union(docs.sparkSession.createDataFrame(repeated, SCHEMA))
    found = {r.doc_id: r for r in quality_rules.judged(frame, quality_rules.RULES).collect()}
    for doc_id, text, *_ in rows + repeated:
        words = WORD.findall(text or "")
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_rule_order_does_not_change_the_verdict(docs, empty):
    ordered = quality_rules.ordered_rules(docs)
    assert set(ordered) == set(quality_rules.RULES)
    keep = lambda rules: {r.doc_id for r in quality_rules.keep_good(docs, rules).collect()}
    assert keep(ordered) == keep(ordered[::-1])
    assert quality_rules.keep_good(empty).count() == 0


def test_filter_keeps_what_the_verdicts_keep(docs):
    kept = {r.doc_id for r in quality_rules.judged(docs, quality_rules.RULES).where("kept").collect()}
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == kept


def test_stuttering_is_counted_in_texts_of_any_length(spark):
    texts = ["a b " * 9, "a a a a", "a a a a a", "x a a a a a a b a a a a a", "a  a\na\ta a", None, "same " * 100_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    assert dict(frame.select("doc_id", quality_rules.stutters(F.col("text"))).collect()) == dict(enumerate([0, 0, 1, 2, 1, 0, 1]))
    assert [r.kept for r in quality_rules.judged(frame).where("doc_id = 6").collect()] == [False]
    assert quality_rules.keep_good(frame).count() == 0
    assert time.monotonic() - began < 60


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(11)

    def differing(one, other):
        return sum(int(x).bit_count() for x in (ngram_join.odd_ranges(one) ^ ngram_join.odd_ranges(other)).view("uint64"))

    for size in (4, 9, 60, 500, 5000):
        own = np.unique(rng.integers(0, 1 << 63, size, dtype="uint64"))
        for changed in (0, 1, size // 9, size // 2):
            other = np.unique(np.concatenate([own[changed:], rng.integers(0, 1 << 63, changed, dtype="uint64")]))
            assert differing(own, other) <= len(np.setxor1d(own, other))
    one, other = (np.unique(rng.integers(0, 1 << 63, 400, dtype="uint64")) for _ in range(2))
    assert 9 * differing(one, other) > len(one) + len(other)  # cannot link


def test_range_counts_never_rule_out_a_link():
    rng = np.random.default_rng(3)
    for size in [4, 30, 500, 5000]:
        for _ in range(30):
            own = np.unique(rng.integers(0, 2**63, size, "uint64") * np.uint64(2))
            larger = rng.integers(size, size * 5 // 4 + 1)
            other = np.unique(np.concatenate([own[rng.permutation(size)[: size * 9 // 10]], rng.integers(0, 2**63, larger - size * 9 // 10, "uint64")]))
            both = len(np.intersect1d(own, other))
            close = ngram_join.may_link(ngram_join.range_counts(own), ngram_join.range_counts(other), len(own) + len(other))
            assert close or 100 * both < 80 * (len(own) + len(other) - both)
    far = [np.unique(rng.integers(0, 2**63, 500, "uint64") * np.uint64(2)) for _ in range(2)]
    assert not ngram_join.may_link(*map(ngram_join.range_counts, far), 1000)
    crowded = np.arange(2000, dtype="uint64")  # all in one range
    assert ngram_join.may_link(ngram_join.range_counts(crowded), ngram_join.range_counts(crowded), 4000)


def test_lines_repeat_only_in_the_first_document(docs, rows, empty):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    result = line_dedup.without_repeated_lines(docs, counts=True)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    named = docs.withColumnsRenamed({"lang": "dropped", "component": "n_lines"})  # names that the operator uses too
    assert line_dedup.without_repeated_lines(named).columns == named.columns
    assert {r.n_lines for r in line_dedup.without_repeated_lines(named).collect()} == {"x"}
    for r in result.collect():
        text = next(t for i, t, *_ in rows if i == r.doc_id)
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == r.doc_id]
        assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.without_repeated_lines(empty).count() == 0


def components_by_all_pairs(texts):
    """(n_shingles, component_id) per document of ``texts``, a dict by doc_id."""
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(s), root(i)) for i, s in sets.items()}


def found_components(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.components(docs).collect()}


def test_near_duplicate_components_equal_all_pairs(docs, rows, empty):
    assert found_components(docs) == components_by_all_pairs({doc_id: text for doc_id, text, *_ in rows})
    assert ngram_join.components(empty).count() == 0


def test_near_duplicates_among_documents_that_share_passages(spark):
    rng = random.Random(8)
    passages = [invented(rng, 60) for _ in range(6)]
    texts = [f"{passages[i % 2]} {invented(rng, 100)}" for i in range(60)]  # mostly their own text
    texts += [" ".join(rng.sample(passages, 4)) + f" {i} {i}" for i in range(60)]  # nothing but passages
    for text in texts[::7]:  # near copies
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    numbered_texts = dict(enumerate(texts))
    expected = components_by_all_pairs(numbered_texts)
    assert 20 < sum(component != i for i, (_, component) in expected.items()) < len(texts) - 50
    assert found_components(spark.createDataFrame(list(numbered_texts.items()), "doc_id long, text string")) == expected


def test_near_duplicates_with_the_same_doc_id_are_judged_apart(spark):
    rng = random.Random(9)
    one, other, third = (invented(rng, 80) for _ in range(3))
    docs = spark.createDataFrame([(1, one), (5, one + " more"), (5, other), (7, third), (8, other)], "doc_id long, text string")
    found = sorted((r.doc_id, r.component_id) for r in ngram_join.components(docs).collect())
    assert found == [(1, 1), (5, 1), (5, 5), (7, 7), (8, 5)]


@pytest.mark.parametrize("size", [4, 5, 7, 8, 9, 15, 16, 31, 64, 127, 128, 500])
def test_sets_at_the_similarity_limit_share_an_index_entry(size):
    rng = np.random.default_rng(size)
    none, entries = np.zeros(0, "uint64"), ngram_join.index_entries
    for _ in range(60):
        own = np.unique(rng.integers(0, 2**63, size, "uint64") * np.uint64(2))
        for larger in range(size, size * 5 // 4 + 1):
            changed = (size + larger) // 9  # the most differences that a link allows
            if (changed - (larger - size)) % 2:
                changed -= 1
            lost = (changed - (larger - size)) // 2
            new = rng.integers(0, 2**63, larger - size + lost, "uint64") * np.uint64(2)
            other = np.unique(np.concatenate([own[rng.permutation(size)[lost:]], new]))
            common = own[::2]
            for listed in (none, common):
                (one, before), (two, earlier) = entries(own, listed), entries(other, listed)
                _, at, there = np.intersect1d(one, two, return_indices=True)
                after = np.minimum(len(own) - before[at], len(other) - earlier[there])
                assert (9 * after >= 4 * (len(own) + len(other))).any()


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 90)] + [(200, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(90)} | {i: 100 for i in range(100, 161)}


def test_tokens_and_packing(docs, rows, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    pieces = best_fit_packing.tokenized_pieces(docs, path).cache()
    lengths = Counter()
    for r in pieces.collect():
        lengths[r.doc_id] += r.length
    plain = Tokenizer.from_file(path)
    assert lengths == {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t, *_ in rows}
    used = defaultdict(list)
    for r in best_fit_packing.packed(pieces).collect():
        used[r.sequence_id].append((r.offset, r.length))
    for places in used.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(used) == len(_best_fit([r.length for r in pieces.collect()], 2048))
    assert best_fit_packing.packed(best_fit_packing.tokenized_pieces(empty, path)).count() == 0


def _best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return gaps


@pytest.mark.parametrize("seed", range(6))
def test_plan_needs_as_many_sequences_as_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 2, 3, rng.randint(1, 40), rng.randint(1, 100)]) for _ in range(600)]
    plan = best_fit_packing.packing_plan(Counter(lengths), 100)
    starts = defaultdict(list)
    for length, rank, first, offset in plan:
        starts[length].append((rank, first, offset))
    sequences = set()
    for length, count in Counter(lengths).items():
        for rank in range(count):
            start, first, _ = max(s for s in starts[length] if s[0] <= rank)
            sequences.add(first + rank - start)
    assert len(sequences) == len(_best_fit(lengths, 100))


def test_pieces_equal_the_library_and_decode_back(docs, rows, empty):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    ids = piece_encoding.encoded(docs, path).cache()
    expected = {i: library.encode(t or "") for i, t, *_ in rows}
    assert {r.doc_id: list(r.ids) for r in ids.collect()} == expected
    assert {r.doc_id: r.text for r in piece_encoding.decoded(ids, path).collect()} == {i: t or "" for i, t, *_ in rows}
    digest = lambda x: hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()
    assert {r.doc_id: r.ids_sha256 for r in piece_encoding.round_trip_digests(docs, path).collect()} == {i: digest(x) for i, x in expected.items()}
    assert piece_encoding.round_trip_digests(empty, path).count() == 0


def test_fingerprint_likeness_follows_weighted_jaccard(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = [" ".join(base), " ".join(base[:300] + [f"n{i}" for i in range(100)]), " ".join(f"m{i}" for i in range(400)), " ".join(base), None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    found = fingerprints.fingerprinted(frame, 256).collect()
    assert len(found) == 10
    prints = {r.doc_id: r.fingerprint for r in found}
    alike = lambda a, b: sum(x == y for x, y in zip(prints[a], prints[b], strict=True)) / 256
    assert alike(0, 3) == 1 and alike(0, 2) < 0.02 and prints[4] == [0] * 256
    assert abs(alike(0, 1) - 300 / 500) < 0.12


def test_shards_hold_equal_bytes_even_with_one_value_for_most_rows(spark):
    rng = random.Random(2)
    data = [(i, 100 if i % 3 else rng.randint(1, 5000), 7 if i % 3 else rng.randrange(2**32)) for i in range(6000)]
    frame = spark.createDataFrame(data, "doc_id long, size long, crc long")
    shard = sharding.shard_expression(frame, 7, ["crc", "size"], "size", ["crc", "doc_id"])
    totals = {r[0]: r[1] for r in frame.groupBy(shard.alias("s")).sum("size").collect()}
    assert sorted(totals) == list(range(7))
    assert max(totals.values()) < 1.05 * sum(totals.values()) / 7
    assert frame.limit(0).select(sharding.shard_expression(frame.limit(0), 7, ["size"], "size", ["doc_id"])).count() == 0


def test_numbers_have_no_gaps_in_a_hot_group(spark):
    frame = spark.createDataFrame([("hot" if i % 4 else "cold", i) for i in range(3000)], "g string, i long")
    found = defaultdict(list)
    for r in numbered(frame, ["g"], ["i"], "n", 3000).collect():
        found[r.g].append(r.n)
    assert all(sorted(n) == list(range(len(n))) for n in found.values())


def test_toxicity_learns_words_and_stems(spark, empty):
    rng = random.Random(3)
    insult = lambda: rng.choice(["blockhead", "nitwit", f"grumb{rng.choice(['el', 'ly', 'ish', 'er'])}"])  # made-up insults
    def text(bad):
        words = invented(rng, rng.randint(20, 80)).split()
        return " ".join(words[:9] + [insult(), insult()] * bad + words[9:])
    data = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    frame = spark.createDataFrame(data, "doc_id long, text string, label int")
    model = toxicity.trained(frame.where("doc_id < 600"))
    scores = {r.doc_id: r.score for r in toxicity.scored(frame, model).collect()}
    right = sum((scores[i] >= 0.7) == bool(label) for i, _, label in data if i >= 600)
    assert right >= 295
    clean = toxicity.without_toxic(frame, model, 0.7)
    assert clean.columns == frame.columns and clean.count() < 740
    assert toxicity.scored(empty, toxicity.trained(frame.limit(0))).count() == 0


def test_quality_classifier_on_held_out_rows(spark, docs):
    rng = random.Random(4)
    junk = lambda: " ".join(w + rng.choice(["$$$", "###"]) for w in invented(rng, 30).split())
    data = [(i, invented(rng, 30) if i % 3 else junk(), int(i % 3 > 0)) for i in range(600)]
    frame = spark.createDataFrame(data, "doc_id long, text string, label int")
    model = quality_classifier.trained(frame.where("doc_id < 450"))
    scores = {r.doc_id: r.score for r in quality_classifier.scored(frame, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(label) for i, _, label in data if i >= 450) >= 147
    assert all(0 <= r.score <= 1 for r in quality_classifier.scored(docs, model).collect())


def test_web_archive_derivatives_refer_to_their_response(spark, workdir):
    page = b'<title>A &amp; B</title><script>x="<p>"</script><p>One <b>two</b></p><p>three<a href="/x?a=1&amp;b=2">link</a>'
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    source = [("<urn:uuid:1>", "http://example.com/d/", "2026-01-01T00:00:00Z", head + page), ("<urn:uuid:2>", None, None, None)]
    source.append(("<urn:uuid:3>", "http://example.com/i", None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89"))
    records = warc.derivatives(spark.createDataFrame(source, warc.RESPONSE))
    found = {(r.refers_to, r.warc_type): r for r in records.collect()}
    assert len(found) == 5 and ("<urn:uuid:3>", "conversion") not in found
    text, facts = found["<urn:uuid:1>", "conversion"], found["<urn:uuid:1>", "metadata"]
    assert text.block == "One two\nthreelink"
    assert text.source_digest == facts.source_digest == f"sha256:{hashlib.sha256(page).hexdigest()}"
    assert "title: A & B" in facts.block and "outlink: http://example.com/x?a=1&b=2" in facts.block
    assert "source-header: Content-Type: text/html; charset=utf-8" in facts.block
    warc.write_warc(records, f"{workdir}/w", "none")
    raw = b"".join(r.content for r in spark.read.format("binaryFile").load(f"{workdir}/w/*.txt").collect())
    lengths = [int(n) for n in re.findall(rb"Content-Length: (\d+)", raw)]
    at = 0
    for n in lengths:
        at = raw.index(b"\r\n\r\n", at) + 4 + n
        assert raw[at : at + 4] == b"\r\n\r\n"
        at += 4
    assert at == len(raw)


def test_pages_with_odd_charsets_are_read(spark):
    names = ["utf-7", "idna", "unicode_escape", "undefined", "nonsense", "windows-1252", "utf-8", "rot13", "iso-8859-99"]
    page = "caf\u00e9 &#xD800; +2AA- \\ud800".encode()
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={}\r\n\r\n"
    source = [(name, "http://example.com/", None, head.format(name).encode() + page) for name in names] * 2
    records = warc.derivatives(spark.createDataFrame(source, warc.RESPONSE)).collect()
    text = {r.refers_to: r.block for r in records if r.warc_type == "conversion"}
    assert len(records) == 4 * len(names) and text["utf-7"] == text["utf-8"] != text["windows-1252"]
    assert warc.derivatives(spark.createDataFrame([], warc.RESPONSE)).count() == 0


def test_links_and_titles_equal_a_parser(spark):
    rng = random.Random(8)
    tags = ['<a href="/p{}">', "<a class=x href='q{}?a=1&amp;b=2'>", "<A HREF = r{} >", '<a name="{}">', '<a title="a{}" href="s">', "<area href=no{}>"]
    other = ["<!-- <a href=c> -->", "<script>'<a href=d>'</script>", "</a>", "<p>", "text ", "<b>x</b>", "a < b "]

    class Links(HTMLParser):
        def handle_starttag(self, tag, attributes):
            if tag == "a" and dict(attributes).get("href"):
                self.found.setdefault(f"http://example.com/{dict(attributes)['href'].lstrip('/')}")

    for _ in range(200):
        page = "".join(rng.choice(tags).format(rng.randrange(9)) if rng.random() < 0.4 else rng.choice(other) for _ in range(30))
        parser = Links()
        parser.found = {}
        parser.feed(page)
        assert warc.page_links(page, "http://example.com/") == list(parser.found), page
    assert warc.page_title("<p><TITLE lang=en>\n A &lt; B </title><title>C</title>") == "A < B"
    assert warc.page_title("<title>open") is None and warc.page_title("") is None


def test_broken_pages_take_no_longer_than_others():
    pieces = ["<title>", "<title ", "<a ", "<a href='", "<a href=\"x", "<b", "<!--", "<!", "<script>", "<style ", "</script ", "</title", "<", "&#"]
    began = time.monotonic()
    for piece in pieces:
        page = "start " + piece * 60_000
        assert warc.page_text(page).startswith("start")
        warc.page_title(page)
        warc.page_links(page, "http://example.com/")
    assert time.monotonic() - began < 30


def test_equal_rows_share_a_shard(spark):
    rng = random.Random(6)
    groups = [(rng.randrange(2**32), rng.randint(900, 1100)) for _ in range(801)]
    data = [(3 * i + k, size, crc) for i, (crc, size) in enumerate(groups) for k in range(3)]
    frame = spark.createDataFrame(data, "doc_id long, size long, crc long")
    shard = sharding.shard_expression(frame, 24, ["crc", "size"], "size", ["crc", "doc_id"])
    placed = frame.select("crc", "size", shard.alias("s")).collect()
    homes, totals = defaultdict(set), Counter()
    for r in placed:
        homes[r.crc, r.size].add(r.s)
        totals[r.s] += r["size"]
    assert all(len(h) == 1 for h in homes.values())
    mean = sum(totals.values()) / 24
    assert len(totals) == 24 and all(abs(t - mean) < 0.04 * mean for t in totals.values())


def test_labelled_sample_is_bounded_and_repeatable(spark):
    docs = spark.createDataFrame([(i, "x" * (i * 10)) for i in range(100)] + [(100, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(101)] + [(200, 1)], "doc_id long, toxic int")
    take = lambda rows, size: labelled_texts(docs, labels, "toxic", F.lit(True), rows, size).collect()
    assert len(take(1000, 500)) == 52 and len(take(20, 10_000)) <= 20
    assert sorted(map(str, take(20, 10_000))) == sorted(map(str, take(20, 10_000)))
