"""Token alignment, source mixing and filter interactions against plain Python, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest

from ledgerlake.llm import filter_audit, mixing, token_alignment
from ledgerlake.llm.best_fit_packing import byte_letters

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, part string"  # columns named like internal ones
VOCABULARY = "the a of red blue green runs sees tree house river stone Stone's anti-matter 12,5 naïve 日本語 x# $9".split()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [None, "", " ", "\n", " \n\t two  blanks\n\n here \n", "One", "▁piece mark", "<|endoftext|> plain </s> <s>", "a\0b",
             "x" * 3000, "日本語" * 500, "tab\tand fixed　blank", "emoji 😀👩‍👩‍👧 é", "trailing   "]
    for _ in range(60):
        few = rng.sample(VOCABULARY, rng.randint(2, len(VOCABULARY)))
        texts.append(" ".join(rng.choice(few) + str(rng.randint(0, 99)) * rng.randint(0, 1) for _ in range(rng.randint(1, 400))))
    texts += [texts[20]] * 30 + ["SHOUT AGAIN " * 150]
    return [(i * 7 % 1000, t, rng.choice([None, "", "b", "a", "é"]), "s", "p") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def encodings(texts):
    """Ids and byte strings of both tokenizers' tokens, from the libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    letters = byte_letters()
    for text in texts:
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        whole = (" " + text).encode()
        yield (ids_a, bytes_a, ids_b, bytes_b) if text and b"".join(bytes_a) == whole == b"".join(bytes_b) else ([], [], [], [])


def plain_alignment(texts):
    found = []
    for ids_a, bytes_a, ids_b, bytes_b in encodings(texts):
        spans = [[], []]
        for k, own in enumerate((bytes_a, bytes_b)):
            at = 0
            for token in own:
                spans[k].append((at, at + len(token)))
                at += len(token)
        links = [(i, j) for i, (s, e) in zip(ids_a, spans[0]) for j, (t, f) in zip(ids_b, spans[1]) if s < f and t < e] if len(ids_a) < 700 else None
        if links is None:  # the same pairs with two hands moving right
            links, i, j = [], 0, 0
            while i < len(ids_a) and j < len(ids_b):
                links.append((ids_a[i], ids_b[j]))
                end_a, end_b = spans[0][i][1], spans[1][j][1]
                i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, start = [], 0
        for cut in cuts:
            own = [",".join(str(i) for i, (s, e) in zip(ids, span) if start <= s and e <= cut) for ids, span in zip((ids_a, ids_b), spans)]
            groups.append("|".join(own))
            start = cut
        found.append((len(ids_a), len(ids_b), groups, links))
    return found


def test_alignment_equals_all_pairs(docs, rows):
    plain = plain_alignment([t or "" for _, t, *_ in rows])
    counts = Counter(pair for *_, links in plain for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = {}
    for (doc_id, *_), (n_a, n_b, groups, links) in zip(rows, plain):
        best = sum(counts[p] == highest[p[0]] for p in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected[doc_id] = (n_a, n_b, len(groups), len(links), best, sum(counts[p] for p in links), digest)
    got = token_alignment.alignments(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_alignment_of_words_in_any_company():
    rng = random.Random(5)
    letters = "ab 's\n\tÉé日  \x1c\x85▁.,!12\0 "
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as t, open(tokenizer("piece_bpe_32k.model"), "rb") as m:
        aligner = token_alignment.Aligner(t.read(), m.read())
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    table = token_alignment.aligned_block(aligner, 0, batch).to_pylist()[:-1]
    for text, row, (n_a, n_b, groups, links) in zip(texts, table, plain_alignment(texts)):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert (row["n_a"], row["n_b"], row["n_links"], row["groups_sha256"]) == (n_a, n_b, len(links), digest), repr(text)


def test_targets_share_out_what_full_sources_leave():
    assert mixing.shared_out([100, 100, 100, 100], [5, 2, 1, 5]) == pytest.approx([2000 / 13, 800 / 13, 400 / 13, 2000 / 13])
    assert mixing.shared_out([10, 990], [5, 2]) == [30, 970]
    assert mixing.shared_out([0, 10], [5, 2]) == [0, 10] and mixing.shared_out([], []) == [] and mixing.shared_out([0], [5]) == [0]


def test_mix_meets_targets_with_whole_copies(spark, rows):
    frame = spark.createDataFrame(rows + rows[:3], SCHEMA)
    got = mixing.mixed(frame, (5, 2, 1)).collect()
    assert sorted(r.size for r in got) == sorted(len(WORD.findall(t or "")) for _, t, *_ in rows + rows[:3])
    by_source = defaultdict(list)
    for r in got:
        assert r.taken % max(r.size, 1) == 0 and 0 <= r.taken <= 3 * r.size
        by_source[r.source].append(r)
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    targets = mixing.shared_out([sum(r.size for r in by_source[s]) for s in order], [(5, 2, 1)[i % 3] for i in range(len(order))])
    for source, target in zip(order, targets):
        own = by_source[source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 0.01 * target + min(r.size for r in own if r.size)
    again = mixing.mixed(frame.repartition(3), (5, 2, 1)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_filter_interactions_equal_running_every_order(spark, docs, rows):
    marks = {doc_id: (doc_id % 3 == 0, doc_id % 5 == 0) for doc_id, *_ in rows if doc_id % 4}
    labels = spark.createDataFrame([(i, int(g), int(t) if i % 7 else None) for i, (g, t) in marks.items()] * 2, "doc_id long, quality int, toxic int")
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    fails, parts = {}, defaultdict(list)
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails[doc_id] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        parts[source or ""].append(doc_id)
    expected = {}
    for part, ids in parts.items():
        shapley, steps = Counter(), {}
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if fails[i][letter]]
                earlier = [i for i in ids if fails[i][letter] and i not in left]
                left = [i for i in left if not fails[i][letter]]
                only = [i for i in ids if fails[i][letter] and sum(fails[i].values()) == 1]
                good = [i for i in gone if marks.get(i, (0, 0))[0]]
                toxic = [i for i in gone if marks.get(i, (0, 0))[1] and i % 7]
                steps["".join(order), step] = (letter, [len(x) for x in (left, gone, earlier, only, good, toxic)])
                shapley[letter] += len(gone)
        for (order, step), (letter, counts) in steps.items():
            expected[part, order, step] = (*counts, shapley[letter])
    got = filter_audit.interactions(filter_audit.failed_masks(docs), labels).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected and len(got) == len(expected)


def test_outcome_fields_do_not_overflow():
    removed, documents = filter_audit.unpacked([31, 0], [2**40, 2**41], "ABCDE")
    assert documents == 2**40 + 2**41 and removed[:, 0].tolist() == [2**40] * 120 and removed[:, 1:].sum() == 0


def test_empty_tables_stay_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert token_alignment.alignments(none, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).count() == 0
    assert mixing.mixed(none, (5, 2, 1)).count() == 0
    assert filter_audit.interactions(filter_audit.failed_masks(none), labels).count() == 0
